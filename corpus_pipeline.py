"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but
the last return exactly the columns of ``documents``, dropping extra columns regardless of name.
Every stage processes the full text and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.llm import queries
from callyield.llm.command_line import run_from_command_line
from callyield.llm.corpus import limit_arrow_batches
from callyield.llm.line_dedup import drop_shared_lines
from callyield.llm.mixing import mix
from callyield.llm.packing import pack_documents
from callyield.llm.simhash import drop_near_duplicates
from callyield.llm.toxicity import drop_toxic
from callyield.storage.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in ``sf_dir``.

    Only the text is scored. Null and empty texts are kept, and duplicate rows get the same result.
    """
    limit_arrow_batches(spark)
    return drop_toxic(docs.select(*COLUMNS), queries.toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the document with the lowest ID, and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty, and null text becomes an empty string.
    Duplicate rows are not deduplicated against each other, and null IDs sort last.
    """
    limit_arrow_batches(spark)
    deduplicated = drop_shared_lines(docs.select(*COLUMNS), queries.MIN_LINE_LENGTH)
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row per SimHash cluster (lowest ID, nulls last).

    Duplicate rows share a cluster, as do all null, empty and whitespace-only texts.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(
        docs.select(*COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to reach the target source mix.

    Null is its own source, null text has zero words, and duplicate rows are sampled individually.
    """
    return mix(docs.select(*COLUMNS), queries.RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    Duplicate rows are each packed. Null or empty text yields only the end-of-document token.
    """
    limit_arrow_batches(spark)
    packed = pack_documents(docs, queries.SEQUENCE_LENGTH, queries.END_OF_DOCUMENT)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_from_command_line({"sequences": run}, __doc__)
