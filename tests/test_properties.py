"""Properties that must hold whatever the data size or layout."""

from __future__ import annotations

import pytest

from pagefold.plans import chunk_reports, dump_reports

from oracle import rows


def _snapshot(df):
    return rows(df.toPandas(), df.columns)


def test_enrichment_keeps_one_row_per_page(spark, medium):
    from pagefold.operators import dumps as D
    from pagefold.sources.dump import read_records

    pages = D.first_pages(read_records(spark, medium), ("title",)).count()
    enriched = dump_reports.title_enrichment(spark, medium)
    assert enriched.count() == pages == enriched.select("id").distinct().count()


def test_rechunking_keeps_every_page(spark, medium):
    from pagefold.operators.chunks import page_sizes
    from pagefold.sources.dump import read_records

    manifest = chunk_reports.dump_rechunk_greedy(spark, medium, max_bytes=50_000).toPandas()
    sizes = page_sizes(read_records(spark, medium)).toPandas()
    assert manifest["pages"].sum() == len(sizes)
    assert manifest["bytes"].sum() == sizes["bytes"].sum()
    assert (manifest["chunk"] >= 1).all()


def test_title_files_round_trip(spark, medium, scratch):
    """Exported title files read back as titles; the non-empty filter drops only empty lines."""
    from pyspark.sql import functions as F

    from pagefold.operators import dumps as D
    from pagefold.operators.topics import nonempty
    from pagefold.sources.dump import read_records, read_title_files

    lines = dump_reports.dump_titles_export(spark, medium, out=scratch)
    titles = read_title_files(spark, scratch)
    assert titles.columns == ["title"]
    assert titles.count() == lines.count()
    expected = D.dump_titles(read_records(spark, medium)).where(F.col("title") != "").count()
    assert nonempty(titles).count() == expected


def test_percent_decoding_agrees_with_python(spark):
    """Generated titles: valid escapes decode like Python's strict decoder, '+' and '_' rules hold."""
    import random
    from urllib.parse import quote, unquote

    from pyspark.sql import functions as F

    from pagefold.functions.text import percent_encode, view_title

    rng = random.Random(11)
    alphabet = list("abcXYZ019 _-.~+*/?#&%'\"") + ["é", "ö", "α", "Ω", "€", "😀"]
    titles = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    encoded = [quote(t, safe="") for t in titles]
    df = spark.createDataFrame(list(zip(titles, encoded)), "raw string, enc string")
    got = df.select("raw", view_title(F.col("enc")).alias("dec"), percent_encode(F.col("raw")).alias("enc2")).collect()
    for row in got:
        assert row.dec == unquote(quote(row.raw, safe=""), errors="strict").replace("_", " ")
        assert row.enc2 == quote(row.raw, safe="-._~")
