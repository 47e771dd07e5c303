"""Helpers for building small test corpora. All texts and credentials are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    row key draw lane offset size target positions position epoch shard slot partition place
    serial spans score fingerprint component_id kept base_failed n_words step steps stratum known
    host path rule verdict tokens start length section ids digest payload id vector count a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate synthetic sentences deterministically from the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve da ön ét".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003here \x1c\x85 but here",
    "😀 𝒜stral ÉCOLE İstanbul ΟΔΟΣ e\u0301 J\u030c \u0301alone ß",
    "a b c a b c a b\na b c\n\n \na b c\na b c\r\n",
    "it's <|endoftext|> <|ENDOFTEXT|> 'LL, Word!?.. 12.5% \x00",
    "again " * 300,
    generate_text(0, 60_000),
]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and long texts, and duplicate texts, IDs and rows."""
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [{"doc_id": 100 + n, "text": generate_text(1 + n % 8)} for n in range(10)]
    rows += [
        {"doc_id": doc_id, "text": generate_text(20 + n)}
        for n, doc_id in enumerate([None, -7, 100])
    ]
    for n, row in enumerate(rows):
        row.update(lang=["en", None][n % 2], source=["b", None, "B", "é"][n % 4])
        row.update(n_chars=len(row["text"]) if row["text"] and n % 3 else None)
    return [*rows, rows[-2], rows[-3], {}]


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def create_df(
    spark: SparkSession, table_name: str, rows: list[dict], parts: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows)).repartition(parts)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark, "documents", [{"doc_id": n, "text": t} for n, t in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten: str
) -> None:
    """Assert that column names are unique and conflicting columns not in ``overwritten`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
