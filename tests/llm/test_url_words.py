"""Words of the documents reach the URL filter by broadcast or by a join."""

import os

from quarry.llm import url_filter
from tests.conftest import data_dir


def test_joined_words_give_the_same_verdicts(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("text").unionByName(
        spark.createDataFrame([("essex university snow windows internationalisation",), (None,)], "text string"))
    pages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pages.parquet")).select("page_id", "url")
    # Addresses made up for the test.
    urls = ["https://www.essex.ac.uk/about", "http://CheapPillsOnline.com/buy?x", "http://snow.org", "no address",
            "http://internationalisationwindows.net/", "http://", "http://a.b/", "http://snow.org", None,
            "http://\u00c9cole-windows.fr/", "http://" + "windows" * 300 + ".com/"]
    pages = pages.unionByName(spark.createDataFrame(
        [(-i, url) for i, url in enumerate(urls, 1)], "page_id long, url string"))
    shared, joined = (
        {r.page_id: r for r in url_filter.judge_urls(pages, [], docs=docs, shared_bytes=size).collect()}
        for size in (url_filter.SHARED_BYTES, 0))
    assert shared == joined and len(shared) == pages.count()
    assert shared[-1].verdict == "allow" and shared[-2].verdict == "block"
