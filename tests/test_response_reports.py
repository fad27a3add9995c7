"""Response reports against reference SQL."""

from __future__ import annotations

import pytest


def test_fetch_with_an_injected_transport(spark, small):
    """A transport built per task answers every distinct request once."""
    from pagefold.operators.fetch import fetch
    from pagefold.sources.tables import read_table

    class EchoTransport:
        """Made-up service for the test: answers 200 with the URL length as body."""

        def fetch(self, urls):
            return [(200, str(len(u)), None) for u in urls]

    requests = read_table(spark, small, "api_responses", "endpoint", "title", "url")
    got = fetch(requests, EchoTransport, partitions=3).toPandas()
    assert len(got) == requests.select("url").distinct().count()
    assert (got["status"] == 200).all()
    assert (got["body"] == got["url"].str.len().astype(str)).all()



def test_an_error_reply_that_breaks_off_gives_a_row(monkeypatch):
    """Made-up replies: one error whose body is cut short, one that is whole."""
    import http.client
    import io
    import urllib.error
    import urllib.request

    from pagefold.operators.fetch import HttpTransport

    class Broken(io.BytesIO):
        def read(self, *args):
            raise http.client.IncompleteRead(b"<ht")

    bodies = {"http://a.test/1": Broken(), "http://a.test/2": io.BytesIO(b"gone")}

    def refuse(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 404, "Not Found", {}, bodies[request.full_url])

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    broken, whole = HttpTransport("test", retries=0).fetch(list(bodies))
    assert broken[:2] == (None, None) and broken[2].startswith("IncompleteRead")
    assert whole == (404, "gone", None)
