"""Small test corpora. All words and texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import expr

import playtally.llm

SYLLABLES = {
    "aa": "ka ki ku ta ti mo na ri sa yo".split(),
    "bb": "bré lün çe gôd phé öz ùv wé éch".split(),
    "cc": "жа ло ми бу ще ны ря го".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(seed, count, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed, count=60, lang="aa"):
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, count, lang)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(tokens, seed, n_edits):
    """Return a copy of `tokens` with random substitutions, insertions and deletions."""
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        new_tokens = [f"x{rng.randrange(3)}"]
        tokens[i : i + 1] = rng.choice([new_tokens, [], new_tokens + tokens[i : i + 1]])
    return tokens


def make_document_table(rows):
    """Build an Arrow table of documents from texts or dicts. `doc_id` defaults to the row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    return pa.Table.from_pylist(
        [{"doc_id": n, **row} for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def labels(spark, **columns):
    ids = range(len(next(iter(columns.values()))))
    values = {name: pa.array(column, pa.int32()) for name, column in columns.items()}
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **values})
    )


def make_benchmark_table(texts):
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.table({"item_id": ids, "text": pa.array(texts, pa.string())})


# Larger than 2 MB, so that a task has to process it in multiple slices.
LONG_TEXT = prose("long", 360_000)
EDGE_CASE_ROWS = [
    {"doc_id": 1, "text": None},
    {"doc_id": 2, "text": ""},
    {"doc_id": 3, "text": " \n\t\n"},
    {"doc_id": 4, "text": "12 + 3 = 15 \x00 😀"},
    {"doc_id": 5, "text": LONG_TEXT, "lang": "aa", "source": "books"},
    {"doc_id": 6, "text": "z" * 5000, "lang": "aa", "source": "web"},
    {"doc_id": 7, "text": prose("twice"), "lang": "aa", "source": "web"},
    {"doc_id": 7, "text": prose("twice"), "lang": "aa", "source": "web"},
    {"doc_id": 8, "text": prose("one", lang="bb"), "lang": "bb", "source": "web"},
    {"doc_id": 8, "text": prose("other", 70, "bb"), "lang": "bb", "source": "web"},
    {"doc_id": None, "text": prose("unnamed"), "lang": "aa"},
]


def with_clashing_columns(df):
    """Add a dummy column for each quoted name in `playtally.llm` to expose column name collisions."""
    modules = Path(playtally.llm.__path__[0]).glob("*.py")
    source_code = " ".join(module.read_text("utf-8") for module in modules)
    names = sorted(set(re.findall(r'"([a-z_]+)"', source_code)) - set(df.columns))
    return df.select("*", *(expr(f"'clash' AS `{name}`") for name in names))


def make_edge_case_documents_df(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
