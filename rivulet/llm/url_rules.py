"""Judging web addresses by host and path rules, and by a weighted vocabulary for all others.

The longest fitting rule decides. Where none fits, an Aho-Corasick automaton counts the vocabulary's terms
in the address. A term counts only between characters that are not letters, so that names which merely
contain it pass. One strict term, or several different soft ones, block the address.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import read_table

# Terms that block an address on their own.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "porn", "pornhub", "sex", "viagra", "xvideos", "xxx")
# Terms that block an address when SOFT_LIMIT different ones occur.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "crack", "farm", "free", "jackpot", "keygen", "loan", "loans", "nude",
    "pharmacy", "pill", "pills", "poker", "slots", "spam", "torrent", "track", "tracker", "warez", "win",
)
SOFT_LIMIT = 2


class Rule(NamedTuple):
    """Fits `host` with all its subdomains where the path begins with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def matching_rule(rules: tuple[Rule, ...], host: str, path: str) -> Rule | None:
    """The longest fitting rule, by host and path together; of equally long ones the first."""
    fits = [r for r in rules if path.startswith(r.path) and (host == r.host or host.endswith(f".{r.host}"))]
    return max(fits, key=lambda r: len(r.host) + len(r.path), default=None)


def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def count_terms(terms: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in `url` as whole words."""
    text = url.lower()
    found = set()
    for last, (term, is_strict) in terms.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalpha()) and not text[last + 1 : last + 2].isalpha():
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def _judge(rules: tuple[Rule, ...], strict: tuple[str, ...], soft: tuple[str, ...], soft_limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(strict, soft)
        for batch in batches:
            rows = []
            for url, host, path in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                rule = matching_rule(rules, host, path)
                n_strict, n_soft = count_terms(terms, url or "")
                verdict = rule.verdict if rule else "block" if n_strict or n_soft >= soft_limit else "allow"
                rows.append((rule and rule.host + rule.path, verdict, n_strict, n_soft))
            rule, verdict, n_strict, n_soft = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(rule, pa.string()), pa.array(verdict, pa.string()),
                 pa.array(n_strict, pa.int32()), pa.array(n_soft, pa.int32())],
                ["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"],
            )

    return run


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """One row per row of `pages` (page_id, url): host, path, rule, verdict, n_strict, n_soft.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased; the path goes on
    to the next `?` or `#`. Both are empty if the address is null or has no `://`; no rule fits then, and
    the vocabulary decides. `rule` is null where none fits. No data is shuffled.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    located = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(rest, F.lit("")).alias("_rest"))
    host = F.regexp_extract("_rest", r"^[^/?#]*", 0)
    capitals, letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = located.select(
        "page_id",
        "url",
        F.translate(host, capitals, letters).alias("host"),
        F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    schema = "page_id long, host string, path string, rule string, verdict string, n_strict int, n_soft int"
    return parts.mapInArrow(_judge(rules, strict, soft, soft_limit), schema)


def judged_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """A verdict for the address of every one of `pages`."""
    return judge_urls(read_table(spark, table_dir, "pages"))
