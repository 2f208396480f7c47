"""Synthetic text and DataFrame helpers for testing the corpus operators."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from plumecast.sources.tables import create_local_df

SYLLABLES = {
    "north": "ka ki ko ta ti to nen lai su vu ää ös".split(),
    "south": "ba be bo ra re ro mo mi del gli zio ne".split(),
    "west": "th sh wh ou ea ing er ed ck ly st nd".split(),
}

# The operators' internal and output column names, added to test inputs to check that name collisions are harmless.
CONFLICTING_COLUMNS = """doc row result count signature digest spans ids start end score keep rejected lang_pred findings
sketch lines part label evidence host bytes words held n leader""".split()


class TextGenerator(Random):
    def words(self, n: int, lang: str = "north") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(n)
        ]

    def text(self, n_words: int, lang: str = "north") -> str:
        return " ".join(self.words(n_words, lang))

    def reworded(self, text: str, n_changes: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), n_changes):
            words[index] = f"x{self.getrandbits(40):x}"
        return " ".join(words)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
