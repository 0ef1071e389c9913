"""Test document quality metrics against reference SQL, and host filtering on synthetic sites."""

from pyspark.sql import functions as F

from tests.llm.corpus import frame, generate_text, stated
from tests.support import LARGE_TABLE_SETTINGS, assert_rows, collect_dicts
from wayledger.llm import queries
from wayledger.llm.host_rules import apply_host_rules, extract_host, evaluate_hosts
from wayledger.session import settings


def test_quality_metrics_match_reference_sql(spark, any_corpus):
    result = queries.quality_verdicts(spark, any_corpus)
    assert_rows(result.select(result.columns[:7]), stated(any_corpus, "text_measures"))
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_all_pages_of_low_quality_host_unless_sample_is_small(spark):
    def make_site_rows(url: str | None, num_good: int, num_bad: int) -> list[tuple]:
        return [
            (n, generate_text(n, 30) if n < num_good else "buy", None, url)
            for n in range(num_good + num_bad)
        ]

    rows = [
        row
        for n in range(20)
        for row in make_site_rows(f"http://s{n}.example/", 36 + n % 3, 4)
    ]
    rows += make_site_rows("https://WWW.Spam.example/a?b", 6, 54) + make_site_rows(
        "http://m.new.example", 1, 2
    )
    rows += make_site_rows(None, 1, 50)
    with settings(spark, LARGE_TABLE_SETTINGS):
        result = apply_host_rules(frame(spark, rows), extract_host("source"))
        kept_counts = dict(result.groupBy("host").agg(F.count_if("kept")).collect())
    assert result.count() == len(rows)
    assert [
        kept_counts[host]
        for host in ("s0.example", "spam.example", "new.example", None)
    ] == [36, 0, 1, 1]


def test_failure_rate_shrinkage_is_stronger_for_small_samples(spark):
    counts = {f"h{n}": (100, 5 + 2 * n) for n in range(10)} | {
        "few": (4, 2),
        "many": (400, 200),
    }
    rows = [
        (host, n < num_failed)
        for host, (num_docs, num_failed) in counts.items()
        for n in range(num_docs)
    ]
    host_stats = evaluate_hosts(
        spark.createDataFrame(rows, "host string, failed boolean"), 0.5
    )
    rates = {row["host"]: row["host_failure_rate"] for row in collect_dicts(host_stats)}
    assert 0.05 < rates["h0"] < rates["few"] < rates["many"] < 0.5


def test_rejects_documents_with_excess_symbols_or_repeated_lines(spark):
    texts = [
        generate_text(1, 40),
        generate_text(1, 40).replace(" ", " | "),
        generate_text(1, 40) + "\nmenu" * 4,
    ]
    result = apply_host_rules(
        frame(spark, enumerate([*texts, texts[2] + "\nmenu"])), F.lit(None)
    )
    assert_rows(
        result.filter("NOT base_failed AND kept").select("doc_id"), [(0,), (2,)]
    )
