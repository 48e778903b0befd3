"""Small test corpora. All texts, addresses and numbers are synthetic."""

from random import Random

from pyspark.sql.functions import lit

from tagloom.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly".split(),
    "de": "en er ch ein ge ung sch be ver keit ä ö ü ß pf".split(),
    "es": "ción os as es do ñ que ra ll rr ado í ó ja ga".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two Words",
    "123 456 !!!",
    "no break em \x1c\x85 É ß İ \U0001f600 é ́x 日本語 ΟΔΟΣ ΟΔΟΣ.",
    "nul\x00inside \x00\x00 <s> </s> <|endoftext|> ▁marks▁ � it's  'll",
    "line\nline\n\n \nline\r\nline",
    "a" * 3000,
    "ab " * 700,
    " " * 1200 + "end",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score lang_pred fingerprint component_id rank row key start end length ids offset spans "
    "sequence_id kept n_words n_tokens distance group point hits items redacted draw size block"
).split()


def generate_text(rng, n_words, lang="en"):
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    words = ("".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths)
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def numbered(texts, first_id=0):
    return [document(first_id + i, text) for i, text in enumerate(texts)]


def make_edge_case_rows(first_id=1000):
    """Build rows with edge-case and very long texts, nulls in every column, and duplicate rows and ids."""
    rng = Random(first_id)
    rows = numbered([*EDGE_CASE_TEXTS, generate_text(rng, 15_000)], first_id)
    duplicate_row = document(first_id + 100, generate_text(rng, 70))
    return rows + [
        duplicate_row,
        duplicate_row,
        document(first_id + 100, generate_text(rng, 60)),
        document(None, duplicate_row[1]),
        document(-7, generate_text(rng, 80), None, None),
        (None,) * 5,
    ]


def corpus(spark, rows, n_partitions=3):
    """Create a partitioned documents DataFrame with extra columns that must not affect results."""
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
