"""Jobs that run the operators over the full ``documents``, ``pages`` and ``embeddings`` tables in a directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.job import job
from millplan.llm import (
    alignment,
    bpe,
    collocations,
    curve_search,
    exact_search,
    language,
    licences,
    lm_scoring,
    main_text,
    packing,
    pieces,
    pii,
    simhash,
)
from millplan.llm.pii_mentions import PII_PATTERNS, SECRET
from millplan.llm.token_pairs import TokenizerDefinitions
from millplan.llm.word_cache import read_tokenizer, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@job
def exact_top_scores(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k matches for one in ``query_every`` embeddings, by inner product of quantised vectors."""
    vectors = read_table(spark, source, "embeddings").withColumn(
        "embedding", exact_search.quantise("embedding")
    )
    return exact_search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


@job
def licence_scan(
    spark: SparkSession, source: str, catalogue: str | None = None
) -> DataFrame:
    """Detect the licences in each document, using the built-in catalogue or one read from Parquet."""
    catalogue_df = spark.read.parquet(catalogue) if catalogue else None
    scanned = licences.scan_licences(
        read_table(spark, source, "documents"), catalogue_df
    )
    return scanned.withColumn("licences", F.array_join("licences", ","))


@job
def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(read_table(spark, source, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "by_consensus",
    )


@job
def language_model_scores(
    spark: SparkSession, source: str, order: int = lm_scoring.NGRAM_ORDER
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, 7)
    model = lm_scoring.fit_ngrams(docs.filter(~held_out), order)
    train_tokens = F.lit(model.layout.tokens).cast("bigint").alias("train_tokens")
    scores = lm_scoring.score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


@job
def simhash_groups(
    spark: SparkSession,
    source: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


@job
def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document with BPE, returning the token count and digests of the ids and decoded text."""
    definition = read_tokenizer(tokenizer)
    encoded = bpe.encode_texts(read_table(spark, source, "documents"), definition)
    return bpe.decode_ids(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def nearest_neighbours(
    spark: SparkSession,
    source: str,
    k: int = 20,
    query_every: int = 20,
    recall: float = curve_search.TARGET_RECALL,
) -> DataFrame:
    """Find the approximate nearest neighbours of one in ``query_every`` embeddings, by inner product."""
    vectors = read_table(spark, source, "embeddings")
    return curve_search.approximate_neighbours(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k, recall
    )


@job
def identify_languages(
    spark: SparkSession, source: str, sample_size: int = language.SAMPLE_SIZE
) -> DataFrame:
    """Predict the language of each document, holding out a third of the documents from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, 3)
    model = language.fit_language_model(docs.filter(~held_out), sample_size)
    return language.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


@job
def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Find the PII spans in each document. The digest covers the spans of the four structured PII kinds."""

    def format_spans(spans: Column | str) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    def count_seeds(kind: str) -> Column:
        return (
            F.size(F.filter("seeds", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_df = pii.find_personal_data(read_table(spark, source, "documents"))
    return pii_df.withColumn(
        "seeds", F.filter("spans", lambda span: ~span["discovered"])
    ).select(
        "doc_id",
        *map(count_seeds, PII_PATTERNS),
        F.sha2(
            format_spans(F.filter("seeds", lambda span: span["kind"] != SECRET)), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_seeds(SECRET),
        (F.size("spans") - F.size("seeds")).cast("bigint").alias("n_discovered"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


@job
def packed_pieces(
    spark: SparkSession,
    source: str,
    tokenizer: str = BYTE_TOKENIZER,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Pack documents into cost-balanced training sequences and return the position of each chunk."""
    return pack_with_checksums(
        read_table(spark, source, "documents"), tokenizer, capacity
    ).drop("ids")


def pack_with_checksums(
    docs: DataFrame, tokenizer: str = BYTE_TOKENIZER, capacity: int = packing.CAPACITY
) -> DataFrame:
    """Pack documents into sequences and add the CRC-32 of each chunk's token ids."""
    packed = packing.pack_documents(
        docs, read_tokenizer(tokenizer), capacity
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


@job
def sentencepiece_round_trip(
    spark: SparkSession, source: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Round-trip each document through SentencePiece, returning the token count and digests of the ids and text."""

    @F.arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    definition = resolve_tokenizer_path(model).read_bytes()
    encoded = pieces.encode_texts(read_table(spark, source, "documents"), definition)
    return pieces.decode_ids(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        hash_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def phrase_collocations(
    spark: SparkSession,
    source: str,
    min_count: int = collocations.MIN_COUNT,
    top: int = collocations.TOP_PHRASES,
) -> DataFrame:
    """Find the highest-scoring frequent collocations of two to four words in each language."""
    return collocations.mine_collocations(
        read_table(spark, source, "documents"), min_count, top=top
    )


@job
def tokenizer_alignment(
    spark: SparkSession,
    source: str,
    tokenizer: str = BYTE_TOKENIZER,
    model: str = PIECE_MODEL,
) -> DataFrame:
    """Compute per-document token alignment metrics between a byte-level tokenizer and a SentencePiece model."""
    docs = read_table(spark, source, "documents")
    definitions = TokenizerDefinitions(
        read_tokenizer(tokenizer), resolve_tokenizer_path(model).read_bytes()
    )
    aligned = alignment.align_distinct_texts(docs, definitions)
    metrics = alignment.with_alignment_metrics(
        aligned, alignment.count_token_pairs(aligned)
    )
    groups_digest = F.when(
        F.col("n_groups") > 0, F.sha2(alignment.format_alignment_groups(), 256)
    ).otherwise("")
    return alignment.join_metrics_to_documents(
        docs,
        metrics.select(
            "digest", *alignment.METRIC_COLUMNS, groups_digest.alias("groups_sha256")
        ),
    )
