"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last preserve their input columns. Nulls, duplicate rows and long texts are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from airledger.llm.decontamination import drop_contaminated, find_overlaps
from airledger.llm.jaccard_join import drop_near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.queries import END_ID, default_tokenizer_path, read_table
from airledger.llm.repetition import check_repetition
from airledger.llm.shards import quoted_columns
from airledger.llm.substring_dedup import remove_repeated_passages
from airledger.session import configure, materialize, scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or repetitive."""
    configure(spark)
    checked_df = check_repetition(docs.select("text", struct("*").alias("row")))
    return checked_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on 5-word shingles), keeping the lowest ID."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 100 bytes that occurred earlier, and update ``n_chars``.

    Removed spans align to character boundaries. A document is dropped if all its text is removed,
    and passes through unchanged if nothing is removed, even if its text is null.
    """
    configure(spark)
    metadata = struct(
        *quoted_columns(docs.drop("text")), col("text").isNotNull().alias("text")
    )
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("row")),
        min_bytes=100,
        whole_characters=True,
    )
    text = col("kept_bytes").cast("string")
    is_unchanged = size("removed_spans") == 0
    row = col("row").withField("text", when(col("row.text"), text))
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    retained_df = deduplicated_df.filter(is_unchanged | (length("kept_bytes") > 0))
    return (
        retained_df.select(row.alias("row"))
        .select("row.*")
        .select(quoted_columns(docs))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences: one row per chunk, with token IDs and their CRC32."""
    configure(spark)
    chunks_df = pack_documents(
        docs, default_tokenizer_path(), end_id=END_ID, capacity=2048
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor does not recompute earlier stages. These intermediate files are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs)
