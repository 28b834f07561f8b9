"""The production mixture and shard count, shared by the predefined queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from macroloom.llm.mixing import MixtureLevel, mix_sources

N_SHARDS = 16

# Sources by domain. Unlisted sources are web crawls.
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.25, "curated": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02
# Token budget as a multiple of the corpus size, and the maximum number of epochs per document.
BUDGET = 0.8
MAX_EPOCHS = 2.0


def source_domain() -> Column:
    """Map a document's source to its domain."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*domain_cases, lit("web"))


def build_training_mixture(docs: DataFrame, epoch_column: str = "epoch") -> DataFrame:
    """Build a mixture weighted by domain, then by language, then uniformly across sources."""
    levels = [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return mix_sources(docs, levels, BUDGET, MAX_EPOCHS, epoch_column=epoch_column)
