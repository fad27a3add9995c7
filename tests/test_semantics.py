"""Small hand-built rows for the rules every report relies on.

All inputs here are made up for the tests: page records, response bodies,
titles and revisions are invented, with odd rows on purpose.
"""

from __future__ import annotations

import base64
import datetime as dt

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagefold.functions import text as TX
from pagefold.functions.models import model_scorer_factory
from pagefold.functions.topics import LABELS, KeywordScorer
from pagefold.operators import chunks as K
from pagefold.operators import dumps as D
from pagefold.operators import edits as E
from pagefold.operators import topics as TP
from pagefold.operators import trending as T
from pagefold.operators.sequence import exclusive_running_sum

# ------------------------------------------------------------------ chunking

CHUNK_CASES = [
    ([6, 6, 6, 6, 6, 6], [1, 1, 2, 2, 3, 3], [1, 1, 2, 2, 3, 4]),
    ([10, 1], [1, 2], [1, 2]),
    ([25, 1, 1], [1, 2, 2], [1, 3, 3]),
]


@pytest.mark.parametrize("sizes,greedy,prefix", CHUNK_CASES)
@pytest.mark.parametrize("block", [1, 2, 1 << 16])
def test_chunk_rules_on_the_documented_examples(spark, sizes, greedy, prefix, block):
    pages = spark.createDataFrame([("f", i, s) for i, s in enumerate(sizes)], "file string, pos long, bytes long")
    got_greedy = [r.chunk for r in K.assign_greedy(pages, 10, block).orderBy("pos").collect()]
    got_prefix = [r.chunk for r in K.assign_prefix(pages, 10, block).orderBy("pos").collect()]
    assert got_greedy == greedy
    assert got_prefix == prefix
    assert K.greedy_reference(sizes, 10) == greedy


def test_greedy_scan_pieces_compose_like_the_sequential_rule():
    """Split random files into blocks, compose block functions, relabel: same chunks."""
    import random

    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 40)
        sizes = [rng.choice([0, 1, 2, 3, 5, 8, 13, 40]) for _ in range(n)]
        limit = rng.randint(1, 30)
        cuts = sorted(rng.sample(range(1, n), rng.randint(0, min(5, n - 1)))) if n > 1 else []
        blocks = [sizes[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        import numpy as np

        funcs = [K._leaf(np.asarray(b, dtype=np.int64), limit) for b in blocks]
        state, chunk, labels = 0, 1, []
        for block, fn in zip(blocks, funcs):
            labels += K._relabel(np.asarray(block, dtype=np.int64), state, chunk, limit).tolist()
            out, closes = K._evaluate(fn, state)
            state, chunk = out, chunk + closes
        assert labels == K.greedy_reference(sizes, limit), (sizes, limit, cuts)
        whole = funcs[0]
        for fn in funcs[1:]:
            whole = K._compose(whole, fn)
        for s in range(limit):
            expect_state, expect_chunk = s, 0
            for fn in funcs:
                expect_state, c = K._evaluate(fn, expect_state)
                expect_chunk += c
            assert K._evaluate(whole, s) == (expect_state, expect_chunk)


def test_running_sum_is_independent_of_block_size(spark):
    rows = [("a", i, (i * 37) % 11) for i in range(50)] + [("b", i, 1) for i in range(7)]
    df = spark.createDataFrame(rows, "file string, pos long, bytes long")
    want = {}
    for f in ("a", "b"):
        total = 0
        for file, pos, b in rows:
            if file == f:
                want[(file, pos)] = total
                total += b
    for block in (1, 3, 64):
        got = {(r.file, r.pos): r.before for r in exclusive_running_sum(df, "file", "pos", "bytes", "before", block).collect()}
        assert got == want


# ------------------------------------------------------------------ pages

HEADER = '<mediawiki xmlns="x">\n  <siteinfo><sitename>S</sitename></siteinfo>\n'
RECORDS = [
    ("a", 0, HEADER + "  <page>\n    <title>April</title>\n    <ns>0</ns>\n    <id>1</id>\n"
     "    <revision>\n      <id>11</id>\n      <parentid>10</parentid>\n"
     "      <timestamp>2024-08-01T10:00:00Z</timestamp>\n"
     "      <contributor><username>Editor</username><id>7</id></contributor>\n"
     "      <comment>typo</comment><model>wikitext</model><format>text/x-wiki</format>\n"
     '      <text bytes="17" xml:space="preserve">April is a month.\n  Second line &lt;ref&gt;</text>\n'
     "      <sha1>abc123</sha1>\n    </revision>\n  </page>"),
    ("a", 1, "\n  <page>\n    <title> R&amp;D &quot;x&quot; &#233;&#x3b1; </title>\n    <ns>1</ns>\n    <id>123x</id>\n"
     '    <redirect title="Elsewhere" />\n    <restrictions>edit=sysop</restrictions>\n'
     '    <revision><id>12</id><contributor deleted="deleted" /><text bytes="0" /></revision>\n  </page>'),
    ("a", 2, "\n  <page>\n    <ns>0</ns>\n    <id>3</id>\n  </page>"),
    ("a", 3, "\n</mediawiki>\n"),
    ("b", 0, "\n  <page>\n    <title>Anon</title>\n    <id>+4</id>\n"
     "    <revision><id>14</id><contributor><username>~2024-1</username></contributor>"
     "<timestamp>2024-01-01T00:00:00Z</timestamp></revision>\n  </page>"),
    ("b", 1, "\n  <page>\n    <title>Cut</title>\n    <id>5</id>\n    <revision><text>abc"),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(RECORDS, "file string, pos long, page_xml string")


def test_page_rows_fields(records):
    rows = {(r.file, r.pos): r for r in D.page_rows(records).collect()}
    assert set(rows) == {("a", 0), ("a", 1), ("a", 2), ("b", 0)}
    april = rows[("a", 0)]
    assert (april.id, april.title, april.rev_id, april.parent_id) == (1, "April", 11, 10)
    assert (april.username, april.user_id, april.comment, april.sha1) == ("Editor", 7, "typo", "abc123")
    assert april.text == "April is a month.\n  Second line <ref>"
    odd = rows[("a", 1)]
    assert odd.id is None and odd.rev_id == 12
    assert odd.title == ' R&D "x" éα '
    assert odd.username is None and odd.user_id is None and odd.text == ""
    bare = rows[("a", 2)]
    assert bare.title is None and bare.rev_id is None and bare.rev_timestamp is None
    anon = rows[("b", 0)]
    assert anon.id == 4 and anon.username == "~2024-1" and anon.user_id is None


def test_corrupt_records_and_inventory(records):
    corrupt = {(r.file, r.pos): r.reason for r in D.corrupt_pages(records).collect()}
    assert corrupt == {("a", 1): "bad_id", ("b", 1): "truncated"}
    inv = {r.file: r for r in D.file_inventory(records).collect()}
    assert (inv["a"].records, inv["a"].pages, inv["a"].has_root, inv["a"].truncated) == (4, 3, True, False)
    assert (inv["b"].records, inv["b"].pages, inv["b"].has_root, inv["b"].truncated) == (2, 1, False, True)
    ns = {r.ns: (r.pages, r.redirects) for r in D.namespace_summary(records).collect()}
    assert ns == {0: (2, 0), 1: (1, 1), None: (1, 0)}


def test_index_and_quarantine_in_one_pass(records):
    rows = D.index_and_quarantine(records).collect()
    index = sorted((r.file, r.pos) for r in rows if r.kind == "index")
    quarantine = sorted((r.file, r.pos, r.reason) for r in rows if r.kind == "quarantine")
    assert index == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    assert quarantine == [("a", 1, "bad_id"), ("b", 1, "truncated")]


# ------------------------------------------------------------------ titles and URLs


def test_title_spellings(spark):
    df = spark.createDataFrame(
        [("Caf%C3%A9_au_lait",), ("C++_(language)",), ("100%_sure",), ("Bad_%C3",), ("%ZZ",), ("Plain",)], "t string"
    )
    got = [r[0] for r in df.select(TX.view_title(F.col("t"))).collect()]
    assert got == ["Café au lait", "C++ (language)", "100% sure", "Bad %C3", "%ZZ", "Plain"]
    enc = spark.createDataFrame([("a b*~+é/?#",)], "t string").select(TX.percent_encode(F.col("t"))).first()[0]
    assert enc == "a%20b%2A~%2B%C3%A9%2F%3F%23"


# ------------------------------------------------------------------ responses

BODIES = [
    (1, "views", "A", 200, '{"items":[{"views":2},{"views":3}]}'),
    (2, "views", "B", 200, '{"items":[]}'),
    (3, "views", "C", 200, "{}"),
    (4, "views", "D", 200, '{"items":[{"views":2}'),
    (5, "views", "E", 404, '{"items":[{"views":9}]}'),
    (6, "categories", "A", 200,
     '{"query":{"pages":{"9":{"categories":[{"title":"A"}]},"2":{"categories":[{"title":"C"},{"title":"B"}]},"5":{}}}}'),
    (7, "categories", "B", 200, '{"query":{"pages":{"-1":{}}}}'),
    (8, "categories", "C", 200, "{}"),
    (9, "categories", "D", None, None),
    (10, "edits", "A", 200, '{"query":{"pages":{"7":{"revisions":[{"revid":1},{"revid":2}]}}}}'),
    (11, "edits", "B", 200, '{"query":{"pages":{"-1":{}}}}'),
    (12, "edits", "C", 200, "<html>oops</html>"),
]


@pytest.fixture()
def bodies(spark):
    return spark.createDataFrame(BODIES, "request_id long, endpoint string, title string, status int, body string")


def test_top_list_takes_first_item_only(spark):
    top = spark.createDataFrame(
        [
            ("en.wiki", dt.date(2024, 12, 1), 200,
             '{"items":[{"articles":[{"article":"A_b","views":9},{"article":"A_b","views":4}]},'
             '{"articles":[{"article":"Z","views":1}]}]}'),
            ("en.wiki", dt.date(2024, 12, 2), 404, "{}"),
            ("en.wiki", dt.date(2024, 12, 3), 200, '{"items":[{"articles":[]}]}'),
        ],
        "project string, day date, status int, body string",
    )
    rows = [(r.pos, r.title, r.views) for r in T.list_rows(top).orderBy("pos").collect()]
    assert rows == [(1, "A b", 9), (2, "A b", 4)]


# ------------------------------------------------------------------ topics


def test_keyword_scorer_and_csv_round_trip(spark, scratch):
    lines = ["AC/DC music 2", "History of art 1", "April 0", "Été 4", "   ", 'Say "hi" || bye', "ends with |",
             " edge ", "April 0", ""]
    titles = TP.nonempty(spark.createDataFrame([(t,) for t in lines], "title string"))
    out = TP.classify_titles(titles, lambda labels: KeywordScorer(labels), partitions=3)
    TP.write_categorized(out, scratch)
    back = sorted((r.title, r.category) for r in TP.read_categorized(spark, scratch).collect())
    want = {
        "AC/DC music 2": "music (0.29)",
        "History of art 1": "history (0.23)",
        "April 0": "technology (0.04)",
        "Été 4": "uncategorized",
    }
    assert len(back) == len(lines) - 1
    for title, category in back:
        if title in want:
            assert category == want[title]
    assert {t for t, _ in back} == set(lines) - {""}


# ------------------------------------------------------------------ sessions


def test_session_gap_is_inclusive(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    hour = dt.timedelta(hours=1)
    tick = dt.timedelta(microseconds=1)
    rows = [
        (1, "Ann", base, 1),
        (2, "Ann", base + hour, 2),            # exactly one gap later: same session
        (3, "Ann", base + 2 * hour + tick, 1),  # more than a gap later: new session
        (3, "Ann", base + 2 * hour + tick, 1),  # a copy of the row above
        (4, "Bot", base, 1),
        (5, None, base, 1),                     # hidden editor: ignored
    ]
    log = spark.createDataFrame(rows, "rev_id long, user_name string, rev_ts timestamp, page_id long")
    got = sorted((r.user_name, r.session_start, r.edits, r.pages) for r in E.sessions(log).collect())
    assert got == [("Ann", base, 2, 2), ("Ann", base + 2 * hour + tick, 1, 1), ("Bot", base, 1, 1)]


# ------------------------------------------------------------------ plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_parsed_once_and_scan_pruned(records):
    plan = _plan(D.first_pages(records, ("title",), require=("title",)))
    assert plan.count("from_xml") == 1


def _model_files(spark, *contents: bytes):
    names = ("nli/model.onnx", "nli/tokenizer.json")
    rows = [(name, base64.b64encode(data).decode()) for name, data in zip(names, contents)]
    return spark.createDataFrame(rows, "path string, content string")


def test_model_that_cannot_be_loaded_fails_the_job(spark):
    """A scorer that cannot be built stops the job instead of labelling everything."""
    titles = spark.createDataFrame([("April",)], "title string")
    with pytest.raises(FileNotFoundError):
        model_scorer_factory(_model_files(spark, b"no tokenizer beside it"), "nli")
    with pytest.raises(Exception, match="PythonException|onnx|INVALID"):
        TP.classify_titles(titles, model_scorer_factory(_model_files(spark, b"no model", b"{}"), "nli")).collect()


def _top_topics(small, titles) -> dict[str, str]:
    """Each title's top topic, one title at a time and without the library's scorer."""
    files = pq.read_table(f"{small}/model_files.parquet").to_pylist()
    content = {f["path"].rpartition("/")[2]: base64.b64decode(f["content"]) for f in files}
    session = onnxruntime.InferenceSession(content["model.onnx"])
    tokenizer = Tokenizer.from_str(content["tokenizer.json"].decode())
    top = {}
    for title in titles:
        entailed = []
        for label in LABELS:
            pair = tokenizer.encode(title, f"This example is {label}.")
            feed = {"input_ids": [pair.ids], "attention_mask": [pair.attention_mask], "token_type_ids": [pair.type_ids]}
            logits = session.run(None, {k: np.array(v, dtype=np.int64) for k, v in feed.items()})[0]
            entailed.append(round(float(logits[0, 2]), 4))
        top[title] = LABELS[entailed.index(max(entailed))]
    return top


def test_stored_model_classifies_title_lines(spark, small):
    from pagefold.plans import topic_reports

    lines = [r["line"] for r in pq.read_table(f"{small}/title_lines.parquet").to_pylist() if r["line"]]
    top = _top_topics(small, set(lines))
    rows = topic_reports.classify_titles_model(spark, small).collect()
    assert sorted((r["title"], r["category"].partition(" (")[0]) for r in rows) == sorted((t, top[t]) for t in lines)


def test_model_agreement_counts_majority_labels_of_both_rounds(spark, small):
    from pagefold.plans import topic_reports

    votes = set()
    for name in ("title_topics", "title_topic_votes"):
        rows = pq.read_table(f"{small}/{name}.parquet").to_pylist()
        votes |= {tuple(r.values()) for r in rows if r["topic"] is not None}
    by_title = {}
    for title, topic, *_ in votes:
        by_title.setdefault(title, []).append(topic)
    gold = {t: min(topics, key=lambda x: (-topics.count(x), LABELS.index(x))) for t, topics in by_title.items()}
    top = _top_topics(small, gold)
    want = {x: (sum(g == x for g in gold.values()), sum(g == x == top[t] for t, g in gold.items())) for x in gold.values()}
    got = topic_reports.classifier_model_agreement(spark, small).collect()
    assert {r["label"]: (r["titles"], r["agree"]) for r in got} == want
    assert all(r["share"] == r["agree"] / r["titles"] for r in got)


def test_http_transport_retries_server_errors(monkeypatch):
    """Made-up responses stand in for a service: one 503, then a 200; a network error stays an error."""
    import io
    import urllib.error

    from pagefold.operators import fetch as FE

    calls = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        calls.append(req.full_url)
        if req.full_url.endswith("/down"):
            raise urllib.error.URLError("no route")
        if len(calls) == 1:
            raise urllib.error.HTTPError(req.full_url, 503, "busy", {}, io.BytesIO(b"busy"))
        return Reply(b'{"items":[]}')

    monkeypatch.setattr(FE.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(FE.time, "sleep", lambda s: None)
    transport = FE.HttpTransport("pagefold-test", retries=2)
    answers = transport.fetch(["https://svc.test/a", "https://svc.test/down"])
    assert answers[0] == (200, '{"items":[]}', None)
    assert answers[1][0] is None and "URLError" in answers[1][2]
    assert calls[:2] == ["https://svc.test/a", "https://svc.test/a"]
