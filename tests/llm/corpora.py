"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic texts with no words, or with unusual separators and scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "x",
    "nul\0inside a\N{NO-BREAK SPACE}b\vc\fd\re\x1cf",
    "İSTANBUL ΟΔΟΣ Straße 東京タワー 🙂🙃",
]

# Names that collide with the operators' internal columns or are difficult to reference.
CLASHING_COLUMNS = "row node size start words label docs results a.b _salt _".split()


def frame(spark, records: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with three partitions from the given records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def create_corpus_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return frame(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CLASHING_COLUMNS, *extra_columns])
    )


def collect_records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries, ordered by ``sort_key`` with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def assert_clashing_columns_preserved(records: list[dict]) -> None:
    assert {row[name] for row in records for name in CLASHING_COLUMNS} == {"mine"}


class RandomTextGenerator:
    """Generates random words and texts from a set of syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne su ta ri po de fu an el"
    ):
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        rng = self.random
        return [
            "".join(rng.choices(self.syllables, k=rng.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = f"new{self.random.randrange(10**9)}"
        return " ".join(words)
