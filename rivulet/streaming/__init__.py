"""Structured Streaming: keyed state functions (changelogs, running counts, per-batch updates,
OVER frames under a watermark) and a runner that writes each micro-batch idempotently."""
