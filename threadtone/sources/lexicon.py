"""Build a sentiment lexicon from a published word list that provides only valence scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.sql import constant, exprs

SCHEMA = "token string, valence double, boost double, negates boolean"

BOOST = 0.293

# Common English words that strengthen, weaken or negate what follows.
INTENSIFIERS = """
    absolutely amazingly completely considerably deeply enormously entirely especially
    exceptionally extremely fully greatly highly hugely incredibly intensely more most particularly
    quite really remarkably so super thoroughly totally tremendously truly unbelievably utterly very
""".split()
DIMINISHERS = """
    almost barely hardly kinda less little marginally mildly occasionally partly scarcely slightly
    somewhat sorta
""".split()
NEGATIONS = """
    ain't aren't can't cannot couldn't didn't doesn't don't hadn't hasn't haven't isn't mustn't
    neither never none nope nor not nothing nowhere rarely seldom shouldn't wasn't weren't without
    won't wouldn't
""".split()


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV file whose first columns are word and valence, and add the built-in modifiers.

    Valences are averaged across spellings that differ only in case. Negations are included both
    with and without their apostrophe.
    """
    valences = (
        spark.read.text(path)
        .groupBy(*exprs(token=r"lower(split_part(value, '\t', 1))"))
        .agg(*exprs(valence=r"avg(try_cast(split_part(value, '\t', 2) AS double))"))
        .filter("valence IS NOT NULL")
    )
    negations = {
        spelling for word in NEGATIONS for spelling in (word, word.replace("'", ""))
    }
    modifiers = [
        *({"token": word, "boost": BOOST} for word in INTENSIFIERS),
        *({"token": word, "boost": -BOOST} for word in DIMINISHERS),
        *({"token": word, "negates": True} for word in sorted(negations)),
    ]
    modifiers_df = spark.sql(
        f"SELECT inline({constant(modifiers, f'array<struct<{SCHEMA}>>')})"
    )
    return valences.join(modifiers_df.drop("valence"), "token", "full").fillna(
        {"negates": False}
    )
