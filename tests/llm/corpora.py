"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random

_SYLLABLES = "ka lo mi ren tus va ne dor pil sa um ek ri zo bal tin fe gu".split()


def make_words(count, seed):
    """Generate ``count`` synthetic words with almost no repeated trigrams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def make_sentence(count, seed):
    """Generate a sentence of ``count`` synthetic words."""
    return " ".join(make_words(count, seed)).capitalize() + "."


def make_paragraphs(count, seed):
    """Generate ``count`` distinct lines of twenty words each."""
    return [make_sentence(20, f"{seed}-{line}") for line in range(count)]


LONG_TEXT = "\n".join(make_paragraphs(2500, "long"))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two Words",
    "12345 67.89 !!!",
    "a\x00b \x1c\x1f c\x85d\xa0e\u2028f\u3000g\u200bh \ufeff",
    "İstanbul STRASSE Straße ΟΔΟΣ e\u0301te\u0301 \u0301x ǅ",
    "漢字かな交じり文 한국어 😀👩\u200d👩\u200d👧 𝔘𝔫𝔦",
    "it's they'll <|endoftext|> x<|startoftext|>y  \r\n  end  ",
    "same " * 3000,
    "x" * 20_000,
    LONG_TEXT,
]

# The edge-case texts, followed by a duplicate row, a duplicate id, null ids and min/max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, make_sentence(60, "repeated")),
    (100, make_sentence(60, "repeated")),
    (101, make_sentence(60, "first use")),
    (101, make_sentence(60, "second use")),
    (None, make_sentence(60, "no id")),
    (None, None),
    (-(2**63), make_sentence(60, "lowest")),
    (2**63 - 1, make_sentence(60, "highest")),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc DELETED score size shard slot fingerprint root ids words _salt label a.b".split()


def make_documents_df(spark, rows):
    """Build a DataFrame of ids and texts, plus columns that collide with operators' internal names."""
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
