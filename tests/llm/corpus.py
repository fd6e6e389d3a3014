"""Small test corpora. All texts, names and credentials here are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["the", "ing", "er", "an", "st", "ou", "wh", "ly", "ed", "th"],
    "de": ["sch", "ung", "ei", "ber", "ü", "keit", "pf", "zu", "ß", "ach"],
    "fr": ["eau", "é", "oi", "que", "ç", "elle", "aux", "è", "tre", "ai"],
}

# Texts that tend to break splitting, counting or normalisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS\n",
    "no break spaces\u0085and\x1cseparators here",
    "é. J̌, İ. ΣΑΣ ßक़. ́mark 😀👩‍👩‍👧 漢字。かな\x00nul",
    "it's 'll I'D 3.14, a.b,c!.. \"q\". x.'s <|endoftext|>a <|ENDOFTEXT|> <|startoftext|>.",
    "a  b   c\n\n d \n e\r\n\r\nf ",
    "again and again " * 40,
    "line one\nline one\n \n \nline one \nline one",
    "x" * 5000 + " " + "x" * 4999 + "y " + "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(99)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(first_id, 60_000)], first_id)
    )
    duplicate = (first_id - 1, generate_text(first_id - 1, 70))
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], generate_text(first_id - 2, 60)),
        (None, "no id"),
        (None, None),
    ]


def make_df(
    spark, rows, schema: str = "doc_id long, text string", n_partitions: int = 3
):
    columns = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
    return spark.createDataFrame(table, schema).repartition(n_partitions)


def with_conflicting_columns(df, *columns: str):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in columns})


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted so the order is independent of partitioning."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
