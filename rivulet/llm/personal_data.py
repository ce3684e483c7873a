"""Personal data in texts: fixed patterns, and a conditional random field for freer spellings.

E-mail addresses, IP addresses, payment cards and international telephone numbers follow patterns and
checksums. Numbers in national form and addresses with a spelt-out "at" do not. For these a linear-chain
conditional random field labels words by their shapes and their neighbours' shapes. It learns from the
short table of examples below and decodes all places of an Arrow batch together. Its spans are added to
those of the patterns and never replace them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import bounded_batches, read_table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# The labelled table. All names and numbers are made up; <p> marks telephone numbers, <e> e-mail addresses.
EXAMPLES = (
    "call <p>(377) 555-0271</p> today",
    "her number is <p>(459) 555-9246</p> .",
    "tel <p>(030) 555-0199</p> or write",
    "phone: <p>(212) 555-0143</p>",
    "ring <p>555-013-4477</p> after six",
    "reach us on <p>415-555-0137</p> or by post",
    "fax <p>212-555-0188</p>, mobile <p>917-555-0102</p>",
    "write to <e>jane.doe [at] example [dot] org</e> soon",
    "contact <e>john [at] example [dot] com</e> .",
    "mail <e>info (at) example (dot) net</e> for help",
    "ask <e>sales (at) example (dot) com</e> about it",
    "we met at ten in the old town",
    "the dot on the map [see below] is wrong",
    "look (at) least once",
    "it cost 1299 in 2024 and 1350 in 2025",
    "order 6625883203433323 was sent",
    "the code 4699858775519183 de la",
    "in chapter 3 there are 24 figures",
    "on 2024-03-11 at 10:30",
    "the score was 3-2 after 90 minutes",
    "version 2.14.1 fixes 310 errors",
    "pages 120-135 (see 2019)",
    "isbn 978-3-16-148410-0 is a book",
    "token = 24be64439e3e49cf46b2d7c90f3602a3",
    "between 1914-1918 and 1939-1945",
    "a distance of 12,500 km (7,767 miles)",
    "server 152.143.123.131 is down",
    "rows 100-200-300 of the table",
    "room (204) on floor 2",
    "about (100) people and 500-600 cars",
    "call <p>212 555 0143</p> today",
    "phone <p>415 555 0137</p> .",
    "my number : <p>917 555 0102</p> , thanks",
    "fax <p>212.555.0143</p> or write",
    "tel: <p>917.555.0102</p>",
    "ring <p>06 12 34 56 78</p> after six",
    "tel <p>01 55 50 01 99</p> .",
    "write to <e>jane at example dot com</e> soon",
    "contact <e>john.doe at example dot org</e> .",
    "mail <e>info at example dot net</e> for help",
    "<e>sales at example dot com</e>",
    "we were at home and the dot was red",
    "stay at example and dot the page",
    "look at the dot on the map",
    "rows 100 200 300 of the table",
    "10 20 30 40 50 and 60",
    "on 06 12 2024 and 11 03 2025",
    "about 12 500 000 people and 300 000 cars",
    "in 2019 2020 and 2021 there were 120 250 and 1300",
    "you can reach me on <p>312 555 0166</p> tomorrow or on <p>628 555 0121</p> .",
    "values 100.200 and 10.250.300 or 3.14",
    "| 120 | 555 | 1430 |",
)
LABELS = (None, "phone", "email")
# Words on either side that a candidate word is labelled together with.
CONTEXT = 3
PASSES = 200

_WORD = re.compile(r"\S+")
# Words that can belong to personal data; stretches of text without any are all labelled `None`.
_CANDIDATE = re.compile(r"[0-9]|\b(?:at|dot)\b", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
# What a spelt-out address has at least.
_SPELT_OUT = re.compile(r"\w\W+at\W.*\w\W+dot\W+\w", re.IGNORECASE | re.DOTALL)
_MARK = re.compile(r"<(/?)([pe])>")


class Field(NamedTuple):
    """features: column of each known feature. weights: label scores by feature. moves: scores of label pairs."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def shape(word: str) -> str:
    """Digits by the length of their run, letters as one `a`; short bracketed words, "at" and "dot" stay as they are.

    Two digits that begin with a zero, as many telephone numbers do, have a shape of their own.
    """
    if word[:1] in "[(" and word[1:-1].isalpha() or word.lower() in ("at", "dot"):
        return word.lower()
    run = lambda m: "02" if len(m[0]) == 2 and m[0][0] == "0" else str(min(9, len(m[0])))
    return re.sub(r"[^\W\d_]+", "a", _DIGITS.sub(run, word.rstrip(".,;:")))


def word_features(words: list[str]) -> list[list[str]]:
    shapes = ["", "", "", *map(shape, words), "", "", ""]
    return [
        [f"0{here}", f"-{before}", f"+{after}", f"{before} {here}", f"{here} {after} ", f"{before} {here} {after}",
         f"{second}<<{here}", f"{here}>>{next_but_one}", f"{third}<<<{here}", f"{here}>>>{next_but_two}"]
        for third, second, before, here, after, next_but_one, next_but_two in zip(*(shapes[i:] for i in range(7)), strict=False)
    ]


def labelled_words(example: str) -> tuple[list[str], list[int]]:
    words, labels, label = [], [], 0
    for part in re.split(r"\s+", re.sub(r"(</?[pe]>)", r" \1 ", example).strip()):
        if mark := _MARK.fullmatch(part):
            label = 0 if mark[1] else {"p": 1, "e": 2}[mark[2]]
        else:
            words.append(part), labels.append(label)
    return words, labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: tuple[str, ...] = EXAMPLES, passes: int = PASSES, rate: float = 0.2, decay: float = 0.002) -> Field:
    """Maximise the regularised log-likelihood of the examples by gradient ascent. The result is always the same."""
    data = [(word_features(words), labels) for words, labels in map(labelled_words, examples)]
    names = {name: i for i, name in enumerate(sorted({f for rows, _ in data for row in rows for f in row}))}
    data = [(np.array([[names[f] for f in row] for row in rows]), np.array(labels)) for rows, labels in data]
    size = len(LABELS)
    weights, moves = np.zeros((len(names), size)), np.zeros((size, size))
    for _ in range(passes):
        change, move_change = -decay * weights, -decay * moves
        for rows, labels in data:
            scores = weights[rows].sum(axis=1)
            n = len(labels)
            ahead, behind = np.zeros((n, size)), np.zeros((n, size))
            ahead[0] = scores[0]
            for t in range(1, n):
                ahead[t] = _log_sum(ahead[t - 1][:, None] + moves, 0) + scores[t]
            for t in range(n - 2, -1, -1):
                behind[t] = _log_sum(moves + scores[t + 1] + behind[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            error = np.eye(size)[labels] - np.exp(ahead + behind - total)
            np.add.at(change, rows, error[:, None, :])
            for t in range(1, n):
                move_change[labels[t - 1], labels[t]] += 1
                move_change -= np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - total)
        weights += rate * change
        moves += rate * move_change
    return Field(names, weights, moves)


def viterbi(field: Field, sequences: list[list[str]]) -> list[np.ndarray]:
    """The best labels of each sequence of words; all sequences advance together, the longest first."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order], np.int64)
    first = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    scores = np.zeros((first[-1], len(LABELS)))
    for row, features in enumerate(f for i in order for f in word_features(sequences[i])):
        known = [field.features[f] for f in features if f in field.features]
        scores[row] = field.weights[known].sum(axis=0)
    best, back = scores[first[:-1]], np.zeros(scores.shape, np.int8)
    for t in range(1, int(lengths.max(initial=0))):
        n = int((lengths > t).sum())
        steps = best[:n, :, None] + field.moves
        rows = first[:n] + t
        back[rows] = steps.argmax(axis=1)
        best[:n] = steps.max(axis=1) + scores[rows]
    labels, label = np.zeros(len(scores), np.int8), best.argmax(axis=1)
    for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
        n = int((lengths > t).sum())
        rows = first[:n] + t
        labels[rows] = label[:n]
        label[:n] = back[rows, label[:n]]
    out: list = [None] * len(sequences)
    for place, i in enumerate(order):
        out[i] = labels[first[place] : first[place + 1]]
    return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the fixed patterns, by start and then in the order of KINDS."""
    found = []
    for kind in KINDS:
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        for match in PATTERNS[kind].finditer(text):
            digits = "".join(_DIGITS.findall(match[0])) if kind in ("card", "phone") else ""
            if kind == "ip" and any(len(part.lstrip("0")) > 3 or int(part) > 255 for part in match[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _complete(kind: str, found: str) -> bool:
    """Whether a labelled span can be a whole telephone number or address."""
    return 7 <= sum(map(len, _DIGITS.findall(found))) <= 15 if kind == "phone" else bool(_SPELT_OUT.search(found))


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Words around candidates; windows that touch are one."""
    end, window = -1, []
    for match in _CANDIDATE.finditer(text):
        if match.start() < end:
            continue
        begin = match.start()
        for _ in range(CONTEXT):
            begin = max(text.rfind(" ", 0, max(0, begin - 1)), text.rfind("\n", 0, max(0, begin - 1))) + 1
        words, after = [], 0
        for word in _WORD.finditer(text, max(begin, end, 0)):
            words.append(word)
            after = 0 if _CANDIDATE.search(word[0]) else after + (word.start() > match.start())
            if after >= CONTEXT:
                break
        if words:
            end = words[-1].end()
            yield words


def _finder(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            base = [pattern_spans(text or "") for text in texts]
            places = [(i, words) for i, text in enumerate(texts) if text for words in _windows(text)]
            added: list[list] = [[] for _ in base]
            for (i, words), labels in zip(places, viterbi(field, [[w[0] for w in words] for _, words in places]), strict=True):
                cuts = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:], strict=False):
                    if kind := LABELS[labels[a]]:
                        start, end = words[a].start(), words[b - 1].start() + len(words[b - 1][0].rstrip(".,;:"))
                        if _complete(kind, texts[i][start:end]) and all(end <= s or e <= start for s, e, _ in (*base[i], *added[i])):
                            added[i].append((start, end, kind))
            written = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
            counts = [pa.array([sum(k == kind for *_, k in spans) for spans in base], pa.int64()) for kind in KINDS]
            hashes = [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base]
            every = [sorted(a + b, key=lambda x: (x[0], KINDS.index(x[2]))) for a, b in zip(base, added, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(hashes, pa.string()), pa.array(map(written, every), pa.string()),
                 pa.array(map(len, added), pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"],
            )

    return run


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): what the patterns found, and all spans.

    n_email, n_ip, n_card and n_phone count spans of the patterns; base_sha256 is the hash of their list.
    `spans` lists these and the added ones as kind:start:end in characters, end exclusive. Null texts are
    empty and have none. `field` is trained from EXAMPLES unless given.
    """
    bounded_batches(docs.sparkSession)
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    schema = f"doc_id long, {counts}, base_sha256 string, spans string, n_added long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_finder(field or train()), schema)


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in all `documents`."""
    return find_personal_data(read_table(spark, table_dir, "documents"))
