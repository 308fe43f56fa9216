"""Jobs over the document, page and embedding tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.llm.conversation_repair import repair_conversations
from handloom.llm.hard_negatives import hard_negatives as mine_negatives
from handloom.llm.html_text import learn_main_blocks, main_text
from handloom.llm.language_id import language_of, learn_languages
from handloom.llm.language_model import score_texts
from handloom.llm.mixing import mix_plan
from handloom.llm.packing import pack_documents
from handloom.llm.simhash_dedup import near_duplicates
from handloom.llm.substring_dedup import repeated_passages, without_passages
from handloom.llm.tables import read, sampled
from handloom.llm.toxicity import learn_toxicity, toxicity_of
from handloom.llm.url_filter import judge_urls, title_words
from handloom.llm.vector_dedup import near_duplicate_vectors
from handloom.llm.vector_search import nearest_vectors

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    documents, pieces = mix_plan(read(spark, data_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens beside their lexical neighbours."""
    return pack_documents(read(spark, data_dir, "documents"), length=1024)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group, on three-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_distance=3)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of fifty words that an earlier one holds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cut = docs.join(repeated_passages(docs, window=50), "doc_id", "left").select(
        "doc_id", without_passages(F.col("text"), F.col("starts"), window=50).alias("cut"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the url of every page, by rules or else by the words in it."""
    pages = read(spark, data_dir, "pages")
    return judge_urls(pages, title_words(pages), URL_RULES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model; a fifth is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                               "train_tokens", "base_score", "score", "bits_per_byte")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), learn_main_blocks(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter is held out from learning to measure accuracy.

    At most 2,000 labelled documents of up to 200,000 characters are learned from.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out & F.col("toxic").isNotNull())
    few = sampled(labels, "doc_id", 2000)
    model = learn_toxicity(docs.join(few, "doc_id").filter("text IS NULL OR length(text) <= 200000"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved on by one.

    The moved labels stand for the labelling errors of real data.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all conversations after damaging a quarter of their rows in known ways.

    By a hash of conversation and turn, rows are dropped, emptied, stripped of sentence ends, repeated or
    given to the user, so that every kind of repair has work to do.
    """
    given = read(spark, data_dir, "conversations")
    damage = F.crc32(F.concat_ws(":", "conv_id", F.coalesce(F.col("turn").cast("string"), F.lit(" ")))) % 20
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    damaged = given.select(
        "conv_id", "turn", F.when(damage == 4, "user").otherwise(role).alias("role"),
        F.when(damage == 1, "").when(damage == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text).alias("text"),
        damage.alias("damage")).filter("damage <> 0")
    return repair_conversations(damaged, F.when(F.col("damage") == 3, 2).otherwise(1), given)
