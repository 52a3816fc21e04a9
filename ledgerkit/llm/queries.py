"""Jobs over the text tables: each applies one operator with production settings to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.contamination import benchmark_matches
from ledgerkit.llm.jaccard_join import similar_groups
from ledgerkit.llm.lattice import score_texts, vocabulary_file
from ledgerkit.llm.licenses import license_labels, license_matches
from ledgerkit.llm.mixing import mix_sources
from ledgerkit.llm.near_vectors import near_groups
from ledgerkit.llm.sharding import assign_shards
from ledgerkit.llm.token_files import checksums, read_token_files, write_token_files
from ledgerkit.llm.tokens import count_tokens, tokenizer_file
from ledgerkit.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
END_OF_TEXT = 1
FOLDS = 5


def fold(doc_id: str) -> Column:
    """A fixed fifth of the documents for each value from 0 to 4, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of 0.98 or more."""
    return near_groups(read_table(spark, sf_dir, "embeddings"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and which exceed the context length."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER), CONTEXT_TOKENS)


def trained_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on the labelled documents outside the held-out fold 0."""
    return train_toxicity(docs, labels, fold("_id") != 0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document, with the fold that was held out of training marked."""
    docs = read_table(spark, sf_dir, "documents")
    model = trained_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids to files, and read the files back with checksums."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path, END_OF_TEXT)
    return checksums(read_token_files(spark, path))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers, names or units."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, sf_dir, "documents"), width=4, percent=85)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 1, 2 and 3 in turn, takes from each document."""
    return mix_sources(read_table(spark, sf_dir, "documents"), weights=(1, 2, 3), share=1.0, max_epochs=3)


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards with equal row counts and equal mixtures of sources."""
    assigned = assign_shards(read_table(spark, sf_dir, "documents"), shards=8)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"), "source")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each document, learned from all but the held-out fold 1."""
    scored = score_texts(read_table(spark, sf_dir, "documents"), fold("doc_id") != 1, vocabulary_file(PIECE_VOCABULARY))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or repeats the wording of."""
    return license_labels(license_matches(read_table(spark, sf_dir, "documents")))
