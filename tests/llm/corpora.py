"""Synthetic test documents, including low-quality text and edge cases."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartpath.sources.literals import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rate kept count word ids node slot n_tokens host fingerprint blocks payload _salt a.b".split()

_SYLLABLES = {
    "north": "ka ri tu mo sek lan vi ost".split(),
    "south": "bé zu ña pho gle ay wh ç".split(),
}


def prose(seed: int, n_words: int, dialect: str = "north") -> str:
    """Generate paragraphs of synthetic words with almost no repeated phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[dialect], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text, either with symbols after every word or in uppercase with exclamation marks."""
    return re.sub(
        r"\w+",
        r"\g<0>$$$" if seed % 2 else lambda match: f"{match[0].upper()}!!",
        prose(seed, n_words),
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two words  'll they're\x1c\x00 12,5 <|endoftext|>  \n\n  İß \U0001f9f8▁ é 漢字 \t ",
    "x" * 3000,
    prose(99, 30_000),
)

# The edge-case texts, plus a duplicate row, one ID with two texts, null IDs, and the maximum and minimum bigint IDs.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (2000, prose(98, 60)),
    (2000, prose(98, 60)),
    (2001, prose(97, 60)),
    (2001, prose(96, 70)),
    (None, prose(95, 60)),
    (None, None),
    (2**63 - 1, prose(94, 60)),
    (-(2**63), prose(93, 60)),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` in three partitions, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
        ).coalesce(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
