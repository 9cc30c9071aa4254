"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Extra columns are dropped, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgrid.llm import (
    language,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    queries,
)
from hazardgrid.llm.batches import with_small_batches
from hazardgrid.llm.columns import null_to_empty, with_struct_fields, word_count
from hazardgrid.llm.weak_labels import generate_synthetic_examples
from hazardgrid.runtime import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by language identification and fill in missing ``lang`` values.

    The model is trained on the labelled documents; if there are none, every document is rejected.
    Null texts and texts without letters are also rejected. Duplicates are kept or dropped together.
    """
    documents = _prepare_documents(docs)
    predictions = language.identify_languages(
        documents, language.train_identifier(documents)
    )
    accepted = predictions.filter("NOT rejected").withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return accepted.select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest ``doc_id``.

    Exact duplicates are reduced to one row. Documents with no words or no id are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        _prepare_documents(docs), shingle_words=5, similarity=0.8
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, updating ``n_chars`` where the length changes.

    No rows are dropped. Rows with nothing to redact, including null or empty text, are unchanged.
    """
    model = personal_data.train_span_tagger(generate_synthetic_examples(docs))
    with_length = _prepare_documents(docs).withColumn("length_before", F.length("text"))
    n_chars = F.expr("if(length(text) <=> length_before, n_chars, length(text))")
    redacted = personal_data.redact_personal_data(with_length, model)
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the standard mix, in shuffled shards.

    Null is treated as a separate source, and sources with no words are excluded. Rows with the
    same ``doc_id`` and source are sampled the same number of times.
    """
    plan = queries.plan_standard_mix(mixing.measure_documents(docs, word_count("text")))
    mixed = mixing.mix_sources(docs.select(COLUMNS), plan)
    return mixed.sortWithinPartitions("shard", "position").select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row's text into SentencePiece ``ids`` and check that it round-trips.

    Null or empty text produces no ids and counts as ``lossless``.
    """
    model = pieces.load_model(queries.tokenizer_path(queries.PIECE_MODEL))
    return with_struct_fields(
        _prepare_documents(docs), pieces.round_trip("text", model)
    ).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == null_to_empty("text")).alias("lossless"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet and read back. Outputs go to new directories under
    ``out_dir``, which defaults to the session's shared directory.
    """
    docs = queries.read_documents(spark, sf_dir)
    base_dir = resolve_output_folder(spark, out_dir)
    for stage_number, (name, stage) in enumerate(PIPELINE_STAGES, start=1):
        result = stage(spark, docs, sf_dir)
        path = f"{base_dir}/{stage_number}-{name}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return with_small_batches(docs.select(COLUMNS))
