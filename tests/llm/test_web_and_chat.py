"""Web archives, page filters and chat formatting."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime
from itertools import groupby

from tidewater.llm import chat, url_filter, warc
from tidewater.llm.tables import new_folder


def test_archives_round_trip_with_records_quoted_in_payloads(spark):
    # Made-up pages that quote a whole record, to mislead the reader.
    quote = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    kinds = [None, "", quote * 3, "é" * 200, "WARC/1.1\r\n", quote + "y" * 300]
    rows = [(i, None if i == 3 else f"http://a/{i}\n", kinds[i % 6]) for i in range(40)]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # many ranges per archive
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        records = warc.read_archives(spark, folder)
        got = {r.page_id: tuple(r) for r in warc.page_records(records).collect()}
        payloads = {bytes(r.payload) for r in records.where("head['WARC-Type'] = 'response'").collect()}
        heads = [r.head for r in records.select("head").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    first, want = {}, {}
    for i, _, html in rows:
        data = (html or "").encode()
        stands = first.setdefault(data, i) if len(data) >= 100 else i
        kind = ("response", None) if stands == i else ("revisit", stands)
        want[i] = (i, len(data), hashlib.sha256(data).hexdigest(), *kind)
    assert got == want
    assert payloads == {(html or "").encode() for _, _, html in rows}
    for head in heads:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= head.keys()
        assert abs((datetime.fromisoformat(head["WARC-Date"]) - datetime.now(UTC)).total_seconds()) < 600
        assert (head["WARC-Type"] == "revisit") == ("WARC-Profile" in head)


def test_pages_follow_rules_and_the_listed_hosts(spark):
    urls = {
        "http://a.example.org/es/1": ("example.org/es/", "block"),
        "http://A.Example.ORG/x?q": ("org/", "allow"),
        "http://example.com/de/1#t": ("com/de/", "block"),
        "http://example.com/en": (None, "allow"),
        "http://x.bad.net?u=://y/": (None, "block"),
        "http://notbad.net/": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("bad.net",), (None,)], "site string")
    rows = url_filter.judge_pages(pages, listed).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == list(urls.values())
    assert (rows[1].host, rows[1].path, rows[4].host, rows[4].path) == ("a.example.org", "/x", "x.bad.net", "")


def test_cascade_is_exact_for_every_host(spark):
    hosts = spark.range(3000).selectExpr("concat('h', id, '.net') AS host")
    listed = spark.range(0, 3000, 7).selectExpr("concat('h', id, '.net') AS site")
    cascade = url_filter.HostCascade(hosts, listed)
    assert len(cascade.levels) > 1
    blocked = {r.host for r in hosts.where(cascade.listed(url_filter.F.col("host"))).collect()}
    assert blocked == {f"h{i}.net" for i in range(0, 3000, 7)}
    assert url_filter.HostCascade(hosts, listed.limit(0)).levels == []


def test_filter_size_follows_the_list_and_not_the_crawl(spark):
    listed = spark.range(500).selectExpr("concat('h', id, '.net') AS site")
    bits = lambda n: sum(
        level[1] for level in url_filter.HostCascade(spark.range(n).selectExpr("concat('h', id, '.net') AS host"), listed).levels
    )
    assert bits(40_000) < 2 * bits(4_000)


def test_spam_sites_come_from_the_pages(spark):
    # Made-up pages: one host with a telling name, one with junk, one with a single junk page among good ones.
    good, junk = "plain words of a page " * 5, "w### x*** y%%% z "
    rows = [
        ("http://big-casino.net/", good), ("http://junk.org/1", junk), ("http://junk.org/1", junk), ("http://JUNK.org/2", good),
        ("http://fine.org/1", junk), ("http://fine.org/2", good), ("http://alphabets.com", None), (None, junk), ("junk", junk),
    ]
    sites = url_filter.spam_sites(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(r.site for r in sites.collect()) == ["big-casino.net", "junk.org"]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(empty, url_filter.spam_sites(empty)).collect() == []


# Made-up turns with control strings, roles that look like them, ties, repeated rows and missing values.
TURNS = [
    (1, 0, "user", "<|/|> <\\|x <|&|>"), (1, 1, "user", None), (1, 2, "assistant", "a<"), (1, 3, "assistant", "|b\\"),
    (2, 0, "we>ird|<", "x"), (2, None, None, "first"), (2, 1, "/", "<"), (2, 2, "&", "|"), (2, 3, " ", "é"), (2, 4, "end\\", ""),
    (2, 5, "100%+", "<|assistant|>"), (2, 6, "assistant", "😀<|"), (2, 7, "пользователь", "\n"), (2, 8, "assistant", ""),
    (None, 5, "assistant", "alone"), (3, 1, "user", "t"), (3, 1, "user", "t"),
]
TURN_COLUMNS = "conv_id long, turn int, role string, text string"


def test_conversations_read_back_exactly(spark):
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(spark.createDataFrame(TURNS, TURN_COLUMNS))).collect()}
    ordered = sorted(TURNS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1]))
    for key, rows in groupby(ordered, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        assert [tuple(t) for t in got[key].turns] == turns
        assert got[key].trained_text == "".join(text for role, text in turns if role == "assistant")
        # The mask alone, laid over the formatted text, gives the assistant's texts.
        at, trained = 0, []
        for run in got[key].loss_runs:
            at += run.skip
            trained.append(got[key].formatted[at : at + run.train])
            at += run.train
        assert got[key].formatted[at:] == chat.END
        assert len("".join(trained).replace("\\", "")) == len(got[key].trained_text.replace("\\", ""))
    assert got[1].formatted.count("<|assistant|>") == 1


def test_conversation_digests_match_plain_python(spark):
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(TURNS, TURN_COLUMNS)).collect()}
    ordered = sorted(TURNS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1]))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, group in groupby(ordered, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        trained = "".join(text for role, text in turns if role == "assistant")
        got = rows[key]
        assert (got.n_turns, got.loss_chars, got.loss_sha256) == (len(turns), len(trained), sha(trained))
        assert got.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
    assert chat.conversation_digests(spark.createDataFrame([], TURN_COLUMNS)).collect() == []
