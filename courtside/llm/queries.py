"""Corpus queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and ``labels``
(``doc_id``, ``quality``, ``toxic``), run one operator over all of it and report
the result per document with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    alignment,
    exact_dedup,
    filter_audit,
    language,
    mixing,
    near_dedup,
    packing,
    quality_model,
    repetition,
    secrets,
    token_files,
    toxicity,
)
from courtside.llm.samples import fold
from courtside.llm.tokens import default_piece_model, default_tokenizer_file
from courtside.session import run_folder
from courtside.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in 2048-token training sequences, with a checksum of their ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_sequences(docs, default_tokenizer_file(), end_id=1, sequence_length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; labels of a third of the documents are held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_model.fit_quality_model(docs, labels.where(~held_out))
    scored = quality_model.score_quality(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", *(f"mix.{c}" for c in ("size", "source_size", "target", "taken")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    network = language.fit_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of each document by four-word shingles; the smallest id of a component stays."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", kept)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and keep-or-drop verdict of each document."""
    return repetition.repetition_verdicts(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of identical texts of each document; the largest id stays."""
    groups = exact_dedup.exact_groups(read_table(spark, data_dir, "documents"), keep="largest")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written bit-packed in ``doc_id`` order, read back and summed up per document."""
    folder = run_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, default_tokenizer_file(), end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of each document; labels of a quarter of the documents are held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 3
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    graded = toxicity.grade_toxicity(docs, model)
    toxic = (F.col("probability") >= 0.5).alias("toxic")
    return graded.select("doc_id", held_out.alias("held_out"), "severity", "probability", toxic)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many each pattern found, where those are (as a digest), and all places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != secrets.NAMED)
    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in secrets.PATTERNS),
        F.sha2(places(by_pattern), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, step by step in every order."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary lie over each document."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_tokens(docs, default_tokenizer_file(), default_piece_model(), groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
