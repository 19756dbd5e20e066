"""The text operators applied to the landed tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.common import table
from acctflow.llm.hmm import score_texts
from acctflow.llm.lexical_search import search
from acctflow.llm.license_texts import TEMPLATES
from acctflow.llm.licenses import scan_licenses
from acctflow.llm.line_dedup import remove_repeated_lines
from acctflow.llm.mixing import mix_sources
from acctflow.llm.neighbours import nearest
from acctflow.llm.packing import pack_documents
from acctflow.llm.quality import judge
from acctflow.llm.resampling import resample
from acctflow.llm.sharding import shard_rows
from acctflow.llm.simhash import near_duplicates
from acctflow.llm.url_filter import host_path_rule, judge_urls, pattern_rule, rule_table

#: Hosts and paths whose pages are taken or left whatever else is known of them.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]

#: Hosts that carry one of these words, by kind, hold little but advertising or text not fit for training.
BAD_HOSTS = {
    "gambling": ["casino", "casinos", "bet", "bets", "betting", "blackjack", "jackpot", "lotto", "poker", "roulette", "slots", "sportsbook"],
    "drug sellers": ["cialis", "pills", "steroids", "tramadol", "viagra", "xanax"],
    "adult sites": ["camgirls", "escort", "escorts", "hentai", "porn", "porno", "xxx"],
    "link farms": ["backlinks", "linkfarm", "seolinks", "spam"],
    "loan offers": ["fastcash", "paydayloan", "paydayloans"],
    "file sharing": ["keygen", "torrent", "torrents", "warez"],
}
#: Pages under these parts of a path have no running text.
BARE_PAGES = {
    "login pages": ["login", "logout", "password", "register", "signin", "signup"],
    "shopping carts": ["basket", "cart", "checkout", "wishlist"],
    "feeds": ["atom", "feed", "feeds", "rss", "sitemap", "trackback"],
    "scripts": ["ajax", "cgi", "phpmyadmin", "xmlrpc"],
}


def page_rules() -> list[tuple]:
    """Rules on hosts and pages, named by kind and word; their patterns hold in whatever case a URL is."""
    hosts = [pattern_rule(f"{kind}: {word}", rf"(?i)^[^/]*(?<![a-z0-9]){word}(?![a-z0-9])", [word], "block") for kind, words in BAD_HOSTS.items() for word in words]
    pages = [pattern_rule(f"{kind}: {word}", rf"(?i)/{word}(/|\.|$)", [word], "block") for kind, words in BARE_PAGES.items() for word in words]
    return [*hosts, *pages, pattern_rule("calendars: calendar", r"(?i)/calendar/\d{4}/", ["calendar"], "block")]


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, folder, "documents"), "doc_id", "text", tokenizer)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents' sources by weights 5, 2 and 1 in turn, no text more than three times."""
    return mix_sources(table(spark, folder, "documents"), "doc_id", "text", "source")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards by their ids, and show where they go with 41."""
    out = shard_rows(table(spark, folder, "documents"), "doc_id", "text", 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by site rules and page patterns."""
    rules = [host_path_rule(*rule) for rule in SITE_RULES] + page_rules()
    out = judge_urls(table(spark, folder, "pages"), "page_id", "url", rule_table(spark, rules))
    site = F.col("rule").isin([rule for rule, _ in SITE_RULES])
    return out.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.substring_index("rule", ": ", 1)).alias("pattern"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles are two bits apart or less."""
    return near_duplicates(table(spark, folder, "documents"), "doc_id", "text", shingle=3, max_bits=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by fixed limits and by their distance from texts of their kind."""
    out = judge(table(spark, folder, "documents"), "doc_id", "text", "lang", "source")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "n_capitals", "distance")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words or more out of every document but the first that has them."""
    return remove_repeated_lines(table(spark, folder, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other vectors for every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that documents carry, with the place of each."""
    return scan_licenses(table(spark, folder, "documents"), "doc_id", "text", TEMPLATES)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that learns from four fifths of them."""
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(table(spark, folder, "documents"), "doc_id", "text", train)


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents that is most like the benchmark's texts, with some luck."""
    return resample(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "text")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 documents that hold most of each benchmark item's words."""
    return search(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "item_id", "text")
