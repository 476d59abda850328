"""Predefined report jobs, each applying one operator to a full table in an input directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.alignment import TokenizerPair, align_corpus
from tablelearn.llm.bpe import BytePairTokenizer
from tablelearn.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tablelearn.llm.decontamination import LeakRule, find_leaks
from tablelearn.llm.license_templates import BASE_PHRASES
from tablelearn.llm.licenses import scan_licenses
from tablelearn.llm.line_dedup import drop_repeated_lines, line_count
from tablelearn.llm.secret_scan import BASE_PATTERNS, EXAMPLE, LIVE, scan_secrets
from tablelearn.llm.sharding import write_shards
from tablelearn.llm.simhash import near_duplicate_groups
from tablelearn.llm.spelling import count_words, group_spellings, word_occurrences
from tablelearn.llm.texts import limit_text_batches, text_or_empty
from tablelearn.llm.toxicity import ToxicityModel, fit_toxicity
from tablelearn.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tablelearn.llm.vocabularies import tokenizer_file
from tablelearn.llm.word_bpe import WordPairTokenizer
from tablelearn.runtime import repartition_if_few_files
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
HOLDOUT_MODULUS = 5

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash (three-word shingles) and the lowest id of its near duplicates within 3 bits."""
    groups = near_duplicate_groups(_read_repartitioned_documents(spark, input_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of base phrase matches.

    ``score`` is the similarity of the best span, or 0 if there is none.
    """
    scanned_df = scan_licenses(_read_repartitioned_documents(spark, input_dir))
    base_spans_df = scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    )
    return base_spans_df.select(
        "doc_id",
        "n_words",
        _count(F.col("base")).alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct("spans.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def token_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and decoded text."""
    round_trip = (
        load_tokenizer(tokenizer_dir).round_trip("text", packed=True).alias("trip")
    )
    return _token_checksums(
        _read_repartitioned_documents(spark, input_dir).select("doc_id", round_trip)
    )


def url_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by rule or else by the trust and distrust propagated to its host."""
    return classify_urls(read_table(spark, input_dir, PAGES), URL_RULES)


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the secret spans in each document: all base pattern matches, plus other matches that look live.

    Each document is treated as a repository, with its source as the owner.
    """

    def is_base(secret: Column) -> Column:
        return secret["pattern"] < len(BASE_PATTERNS)

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_secrets(field: str, value: str) -> Column:
        return _count(F.filter("secrets", lambda secret: secret[field] == value)).alias(
            f"n_{value}"
        )

    return scan_secrets(_read_documents(spark, input_dir)).select(
        "doc_id",
        *[count_secrets("kind", pattern.kind) for pattern in BASE_PATTERNS],
        F.sha2(format_spans(F.filter("secrets", is_base)), 256).alias("base_sha256"),
        format_spans(
            F.filter(
                "secrets", lambda secret: is_base(secret) | (secret["verdict"] == LIVE)
            )
        ).alias("spans"),
        *[count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)],
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it was held out of training for evaluation."""
    score = toxicity_model(spark, input_dir).score("text").alias("score")
    scored_df = _read_repartitioned_documents(spark, input_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contamination_report(
    spark: SparkSession, input_dir: str, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Report which benchmark items each document contains, if any, and the word-level similarity of the best match.

    Exact matches of items too short to count under ``rule`` are listed separately in ``short_items``.
    """
    benchmark = read_table(spark, input_dir, BENCHMARK)
    leaks_df = find_leaks(
        _read_repartitioned_documents(spark, input_dir),
        benchmark,
        replace(rule, list_short=True),
        output="found",
    )
    leaks_df = leaks_df.withColumn(
        "leaks", F.filter("found", lambda leak: leak["words"] >= rule.min_words)
    )
    similarities = F.transform(
        "leaks", lambda leak: 1 - leak["distance"] / leak["words"]
    )
    return leaks_df.select(
        "doc_id",
        (F.array_size("leaks") > 0).alias("contaminated"),
        _count(F.col("leaks")).alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("similarity"),
        F.array_join(
            F.array_except("found", "leaks")["item_id"].cast("array<string>"), ","
        ).alias("short_items"),
    )


def repeated_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's line count, number of duplicate lines dropped, and a checksum of the remaining text."""
    docs = _read_documents(spark, input_dir).select(
        "doc_id", "text", line_count("text").alias("n_lines")
    )
    deduped_df = drop_repeated_lines(docs, dropped="n_dropped")
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def shard_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and report the assignments. Publishes ``shards``."""
    with publish(spark, output_dir) as run:
        sharded_df = write_shards(
            _read_documents(spark, input_dir),
            f"{run.folder}/shards.parquet",
            shards,
            seed,
        )
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text_or_empty("text")).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def spelling_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each longer, repeated word in the corpus to its much more frequent canonical spelling, if any."""
    return group_spellings(
        count_words(word_occurrences(_read_repartitioned_documents(spark, input_dir)))
    )


def word_token_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's word-level BPE token count, with checksums of its token ids and decoded text."""
    docs = _read_repartitioned_documents(spark, input_dir)
    tokenizer = WordPairTokenizer.load(
        tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    ).with_lexicon(docs)
    return _token_checksums(
        docs.select("doc_id", tokenizer.round_trip("text").alias("trip"))
    )


def alignment_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report the token alignment between two tokenizers for each document. Publishes corpus-wide ``token_pairs``."""
    tokenizers = TokenizerPair.load(
        *(tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZER_FILES)
    )

    def checksum(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    alignment = align_corpus(
        _read_documents(spark, input_dir), tokenizers, keep_groups=checksum
    )
    with publish(spark, output_dir) as run:
        run.table("token_pairs", alignment.pairs)
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


REPORTS = (
    near_duplicate_report,
    license_report,
    token_report,
    url_report,
    secret_report,
    toxicity_report,
    contamination_report,
    repeated_line_report,
    shard_report,
    spelling_report,
    word_token_report,
    alignment_report,
)


def toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``input_dir``, excluding the holdout set."""
    labels = read_table(spark, input_dir, LABELS).filter(~_is_held_out())
    return fit_toxicity(_read_documents(spark, input_dir), labels)


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    return BytePairTokenizer.load(tokenizer_file(RANKS_FILE, tokenizer_dir))


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    limit_text_batches(spark)
    return read_table(spark, input_dir, DOCUMENTS)


def _read_repartitioned_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_if_few_files(
        _read_documents(spark, input_dir).select("doc_id", "text"), "doc_id"
    )


def _token_checksums(tokenized_df: DataFrame) -> DataFrame:
    return tokenized_df.select(
        "doc_id",
        (F.octet_length("trip.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def _count(values: Column) -> Column:
    return F.array_size(values).cast("bigint")
