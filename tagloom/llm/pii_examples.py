"""Generate weakly labelled training data for the PII tagger, without human annotation.

Corpus excerpts are labelled with the regex patterns and augmented with random synthetic values.
These include formats that no pattern covers, and non-PII numbers that serve as negative examples.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tagloom.llm.corpus import iter_text_slices
from tagloom.llm.pii_patterns import pattern_spans
from tagloom.scratch import as_scratch_table
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long>>"

_EXCERPT_CHARS = 80
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Maps each template placeholder to (alphabet, min length, max length).
_PLACEHOLDERS = {
    "#": (string.digits, 1, 1),
    "&": (string.digits, 1, 3),
    "~": (string.ascii_lowercase, 2, 8),
    "^": (string.ascii_uppercase + string.digits, 16, 16),
    "*": ("0123456789abcdef", 16, 40),
    "!": (string.ascii_letters + string.digits, 20, 32),
}
# Value templates by PII kind. In pipe-delimited templates, only the second part is labelled.
_PII_TEMPLATES = {
    "email": ("~@~.~", "~.~@~.~", "~.&@~#.~.~", "~_~&@~.~", "~[at]~.~", "~(at)~.~"),
    "ip": ("&.&.&.&",),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
    ),
    "national_id": ("###-##-####",),
    "credential": (
        'token = "|*|"',
        "password=|*",
        "api_key: |!",
        "AKIA^",
        "secret=|!",
        "ghp_!",
    ),
}
_NEGATIVE_TEMPLATES = (
    "&",
    "####",
    "#.#",
    "#.#.",
    "#.#.&",
    "version #.",
    "Version #.#.",
    "####-##-##",
    "##/##/####",
    "##:##",
    "$&.##",
    "&%",
    "&,###,###",
    "####-####",
    "(####)",
    "BY-NC #.#",
    "~&",
    "@~",
    "~=&",
    "www.~.~",
    "& & &",
)
_SUFFIXES = ("",) * 12 + (
    ".",
    ",",
    ";",
    ")",
    "!!",
    "###",
    "***",
    "%%%",
    "&&&",
    "$$$",
    " |",
)


def generate_weak_labels(
    docs: DataFrame, max_documents: int = 500, n_examples: int = 6000
) -> DataFrame:
    """Generate about ``n_examples`` short texts and their ``spans`` from a corpus sample.

    The sample contains the distinct texts with the ``max_documents`` smallest hashes, plus one
    empty text. It is therefore independent of row order and partitioning, and is never empty.
    """
    texts_df = docs.select(col("text").cast("string")).withColumn(
        "draw", xxhash64("text")
    )
    sample_hashes = (
        texts_df.select("draw").distinct().orderBy("draw").take(max_documents)
    )
    sample_df = as_scratch_table(
        texts_df.filter(
            col("draw") <= max((row.draw for row in sample_hashes), default=0)
        )
        .distinct()
        .unionByName(docs.sparkSession.range(1).selectExpr("'' AS text", "id AS draw"))
    )
    examples_per_text = max(n_examples // (len(sample_hashes) + 1), 1)

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bodies in iter_text_slices(batches):
            for seed, body in zip(batch["draw"].to_pylist(), bodies):
                rng, text = Random(seed), body.decode(errors="replace")
                regex_spans = pattern_spans(text)
                texts, spans = zip(
                    *[
                        _make_example(text, regex_spans, rng)
                        for _ in range(examples_per_text)
                    ]
                )
                yield pa.record_batch(
                    {"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
                )

    return sample_df.mapInArrow(generate_examples, f"text string, spans {SPANS_SCHEMA}")


def _make_example(
    text: str, regex_spans: list[dict], rng: Random
) -> tuple[str, list[dict]]:
    """Sample a labelled excerpt, injecting synthetic values unless it overlaps a regex match."""
    start = rng.randrange(max(len(text) - _EXCERPT_CHARS, 0) + 1)
    excerpt = text[start : start + _EXCERPT_CHARS]
    if overlapping := [
        s for s in regex_spans if start < s["end"] and s["start"] < start + len(excerpt)
    ]:
        return text[start : max(span["end"] for span in overlapping) + 8], _shift_spans(
            overlapping, -start
        )
    if rng.random() < 0.08:
        excerpt = excerpt.upper()
    text, spans = _generate_synthetic_value(rng)
    if rng.random() < 0.2:
        extra_text, extra_spans = _generate_synthetic_value(rng)
        text, spans = f"{text} {extra_text}", spans + _shift_spans(
            extra_spans, len(text) + 1
        )

    context_chars = max(_EXCERPT_CHARS - len(text), 0)
    insert_pos = 0 if rng.random() < 0.1 else rng.randint(0, context_chars)
    prefix = excerpt[:insert_pos] + rng.choice("    \n") if insert_pos else ""
    suffix = (
        ""
        if rng.random() < 0.1
        else rng.choice("    \n") + excerpt[insert_pos:context_chars]
    )
    return prefix + text + suffix, _shift_spans(spans, len(prefix))


def _generate_synthetic_value(rng: Random) -> tuple[str, list[dict]]:
    """Generate a random PII value with its span, or a negative example with no spans."""
    kind = rng.choice([*_PII_TEMPLATES, "email", "credential", None, None, None])
    template = rng.choice(_PII_TEMPLATES[kind] if kind else _NEGATIVE_TEMPLATES)
    prefix, value, suffix, *_ = (
        f"{template}|".split("|") if "|" in template else ("", template, "")
    )
    value = "".join(_fill_placeholder(char, rng) for char in value)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return prefix + value + suffix + rng.choice(_SUFFIXES), spans


def _shift_spans(spans: list[dict], offset: int) -> list[dict]:
    return [
        span | {"start": max(span["start"] + offset, 0), "end": span["end"] + offset}
        for span in spans
    ]


def _fill_placeholder(char: str, rng: Random) -> str:
    alphabet, min_length, max_length = _PLACEHOLDERS.get(char, (char, 1, 1))
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
