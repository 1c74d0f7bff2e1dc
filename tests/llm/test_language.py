from marketlake.llm import language

WORDS = {"en": "the harbour and that with from this when only", "de": "der hafen und nicht mit dem eine wird nur", "fr": "le port et pas avec une cette pour dans"}


def page(lang, declared=None, n=8):
    attribute = f' lang="{declared}"' if declared else ""
    return f"<html{attribute}><body><article><p>{(WORDS[lang] + ' ') * n}</p></article></body></html>"


def test_evidence_is_combined(spark):
    docs = spark.createDataFrame([(i, f"{w} " * 30, lang) for i, (lang, w) in enumerate(WORDS.items())] + [(9, None, "xx"), (10, "a", None)],
                                 "doc_id long, text string, lang string")
    rows = [(i, f"https://{lang}.site.example.{lang}/{i}", page(lang, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 12)]
    rows += [(100, "https://de.site.example.de/x", "<p></p>", "de"), (101, "https://x.example.org/", page("fr", "en"), "fr"),
             (102, "https://new.example.net/", "<html lang=fr></html>", "fr"), (103, None, None, None), (104, "::", "", None),
             (None, "https://en.site.example.en/y", page("en"), "en")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, prior string")
    got = {r.page_id: r for r in language.identify_language(pages, language.fit_text_model(docs)).collect()}
    assert len(got) == len(rows) and all(0 < r.probability <= 1.000001 for r in got.values())
    assert {i: got[i].lang for i, *_, want in rows if want} == {i: want for i, *_, want in rows if want}


def test_a_new_host_gets_the_language_of_its_domain(spark):
    docs = spark.createDataFrame([(i, f"{w} " * 30, lang) for i, (lang, w) in enumerate(WORDS.items())], "doc_id long, text string, lang string")
    rows = [(10 * i + k, f"https://h{i}.{lang}-press.co.uk/{k}", page(lang)) for i in range(6) for k, lang in enumerate(WORDS)]
    rows += [(100 + k, f"https://new.{lang}-press.co.uk/", "") for k, lang in enumerate(WORDS)]
    got = {r.page_id: r.lang for r in language.identify_language(
        spark.createDataFrame(rows, "page_id long, url string, html string"), language.fit_text_model(docs)).collect()}
    assert [got[100 + k] for k in range(3)] == [*WORDS]


def test_held_out_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    declared = {r.page_id: r.html.split('lang="')[1][:2] for r in pages.collect()}
    # Without their declarations the pages must still get the right language.
    bare = pages.selectExpr("page_id", "url", "replace(html, ' lang=', ' x=') as html")
    got = language.identify_language(bare, language.fit_text_model(spark.read.parquet(f"{sf001}/documents.parquet"))).collect()
    assert len(got) == len(declared) and sum(r.lang == declared[r.page_id] for r in got) >= 0.97 * len(got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "u", "<p>x")], "page_id long, url string, html string")
    assert [r.lang for r in language.identify_language(pages, language.fit_text_model(docs)).collect()] == [None]
