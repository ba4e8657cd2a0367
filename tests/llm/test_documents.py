"""Operators on documents, against brute force or the plain library call."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import bpe, decontaminate, jaccard, line_quality, pii, sharding, token_files
from tidewater.llm.tables import new_folder
from tidewater.llm.vocabulary import tokenizer_file, vocabulary

# Made-up texts with the odd cases every operator must take.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c d", "É è\tß  x\x1f y", "<|endoftext|> and 's it", "w" * 3000, "la " * 900]
SCHEMA = "doc_id long, text string, source string, kept int, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "host", 7, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, "no id " * 30, "host", 7, 1), (3, "same id, other text", None, 7, 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_brute_force(spark, odd_docs):
    for row in line_quality.judge_documents(odd_docs).join(odd_docs.distinct(), "doc_id").where("doc_id != 3").collect():
        text, words = row.text or "", words_of(row.text)
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_boilerplate_goes_but_copies_stay(spark):
    rnd = random.Random(4)
    own = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    menu = "home about contact 2024\nall rights reserved by the owner of this site and its friends in many lands forever"
    rows = [(i, f"{own(60)}\n{menu}", "a") for i in range(12)]
    rows += [(100, menu + "\n" + own(3), "a"), (101, menu + "\n" + own(3), "b")]
    copy = "\n".join(own(10) for _ in range(5))
    rows += [(200 + i, copy, "a") for i in range(15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    assert 100 not in kept and 101 in kept  # the same text is no boilerplate on another host
    assert all(200 + i in kept for i in range(15))
    assert all("\n" not in kept[i] for i in range(12))


def test_pages_that_are_mostly_menu_go_but_edited_copies_stay(spark):
    rnd = random.Random(6)
    own = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))
    menu = "\n".join(own(12) for _ in range(5))
    rows = [(i, f"{menu}\n{own(40)}", "a") for i in range(30)]
    text = [own(40).split() for _ in range(5)]
    for i in range(30):  # one changed word in one or two of five lines
        lines = [list(line) for line in text]
        for k in rnd.sample(range(5), 1 + i % 2):
            lines[k][rnd.randrange(40)] = own(1)
        rows.append((100 + i, "\n".join(map(" ".join, lines)), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    assert kept == {i: text for i, text, _ in rows if i >= 100}


def test_shards_are_even_and_keep_copies_together(spark, odd_docs):
    rnd = random.Random(2)
    texts = ["x" * rnd.randrange(400) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, 4).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert len(rows) == 300 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 6 * 1200
    assert sharding.shard_by_bytes(odd_docs).count() == odd_docs.count()
    assert sharding.shard_by_bytes(odd_docs.limit(0)).count() == 0


def test_capacity_is_the_smallest_feasible(spark):
    rnd = random.Random(9)
    sizes = [(i, rnd.randrange(1, 50)) for i in range(60)]
    ends = sharding.GroupEnds(spark.createDataFrame(sizes, "group long, size long"))

    def fits(capacity, shards):
        used, room = 1, capacity
        for _, size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    for shards in (1, 3, 8):
        want = next(c for c in range(max(s for _, s in sizes), 4000) if fits(c, shards))
        assert ends.smallest_capacity(shards) == want


@pytest.mark.parametrize("before", [6, 13, 19])
def test_a_group_of_a_third_of_all_bytes_leaves_the_shards_even(spark, before):
    sizes = [10] * before + [100] + [10] * (20 - before)
    ends = sharding.GroupEnds(spark.createDataFrame(list(enumerate(sizes)), "group long, size long"))
    assert ends.smallest_capacity(8) == 100
    cuts = [0, *ends.cuts(8), 300]
    assert max(b - a for a, b in zip(cuts, cuts[1:])) == 100


def test_plain_personal_data_follows_the_patterns():
    # Made-up addresses and numbers.
    text = "Write a.b+c@mail.example.org, call +1 (212) 555-0199 or pay 4111 1111 1111 1111 from 10.0.0.255 or 1.2.3.999."
    found = {(kind, text[s:e]) for kind, s, e in pii.find_plain(text)}
    assert found == {
        ("email", "a.b+c@mail.example.org"), ("phone", "+1 (212) 555-0199"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
    }
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rnd = random.Random(1)
    for _ in range(3000):
        sample = "".join(rnd.choices("ab.@-_% ", k=24))
        assert [s[1:] for s in pii.find_emails(sample)] == [m.span() for m in pattern.finditer(sample)]


@pytest.mark.parametrize("disguised, kind, span", [
    ("é mail jane (at) example (dot) org now", "email", "jane (at) example (dot) org"),
    ("mail jane at example dot org now", "email", "jane at example dot org"),
    ("mail jаne@exаmple.org now", "email", "jаne@exаmple.org"),
    ("ring +one two one two five five five zero one nine nine now", "phone", None),
    ("seen from 203 (dot) 0 (dot) 113 (dot) 9 now", "ip", "203 (dot) 0 (dot) 113 (dot) 9"),  # made up
    ("look at the dot on the wall", None, None),
])
def test_disguises_map_back_to_the_source(disguised, kind, span):
    _, spans = pii.find_spans(disguised)
    assert [s[0] for s in spans] == ([kind] if kind else [])
    if span:
        assert disguised[spans[0][1] : spans[0][2]] == span


@pytest.mark.parametrize("text, want", [
    # Made-up addresses with a look-alike letter in the name, then in the domain.
    ("mail john.sm\u0456th@example.com now", "mail [EMAIL] now"),
    ("mail john.smith@example.c\u043em now", "mail [EMAIL] now"),
])
def test_masks_cover_all_of_a_partly_disguised_address(text, want):
    assert pii.masked(text, pii.find_spans(text)[1]) == want


def test_encoding_equals_the_library(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    words = vocabulary(path)
    want = Counter(
        (r.doc_id, hashlib.sha256(",".join(map(str, words.encode_whole(r.text or ""))).encode()).hexdigest()) for r in odd_docs.collect()
    )
    for part_chars in (400, 32_768):
        encoded = bpe.encode_documents(odd_docs, path, part_chars).collect()
        assert Counter((r.doc_id, hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()) for r in encoded) == want
    digests = bpe.token_digests(odd_docs, path).collect()
    assert Counter((r.doc_id, r.ids_sha256) for r in digests) == want
    texts = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.decoded_sha256) for r in digests) == texts


def test_decoding_equals_the_library_for_any_ids():
    words = vocabulary(tokenizer_file("byte_bpe_50k.json"))
    half_a_character = words.encode_whole("\u6f22")[:1]
    whole = words.encode_whole("caf\u00e9 <|endoftext|> \u6f22")
    for lists in ([whole, [], whole], [whole, half_a_character], [[]], []):
        found = words.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
        assert found == words.tokenizer.decode_batch(lists, skip_special_tokens=False)


def test_joined_parts_equal_the_whole():
    words = vocabulary(tokenizer_file("byte_bpe_50k.json"))
    lengths, rnd = bpe.token_lengths(words), random.Random(7)
    kinds = ["abcdefgh", "the", "!'s\"re ", "  \n\t x", "éß漢字😀", "<|endoftext|>", "0123", "'ll've"]
    for _ in range(150):
        pool = rnd.sample(kinds, rnd.randint(1, 4))
        text = "".join(rnd.choice([p, rnd.choice(p)]) for p in rnd.choices(pool, k=rnd.randint(1, 700)))
        parts = [text[i : i + 90] for i in range(0, len(text), 90)]
        encoded = [bpe.Encoded(p.encode(), np.array(words.encode_whole(p), np.uint32), lengths) for p in parts]
        assert bpe.joined_tree(encoded, words, lengths).ids.tolist() == words.encode_whole(text)


def test_token_files_round_trip(spark, odd_docs):
    path, folder = tokenizer_file("word_bpe_49k.json"), new_folder(spark, "tokens")
    token_files.write_token_files(odd_docs, folder, path)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda d: -1 if d is None else d)
    words, at = vocabulary(path), 0
    want = Counter(np.array([*words.encode_whole(r.text or ""), 1], "<u4").tobytes() for r in odd_docs.collect())
    assert Counter(bytes(r.ids) for r in rows) == want
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_packed_blocks_restore_every_id(size):
    ids = np.random.default_rng(size).integers(0, 300, size).astype(np.uint32)
    ids[::97] = 2**32 - 1
    data, starts = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(data, starts, size) == ids).all()


def test_near_duplicates_match_brute_force(spark):
    rnd, rows = random.Random(3), []
    vocabulary_words = [f"w{i}" for i in range(2000)]
    for _ in range(30):
        base = rnd.choices(vocabulary_words, k=rnd.choice([3, 8, 12, 40, 90, 200]))
        for _ in range(rnd.randint(1, 10)):
            words = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 25))):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary_words)
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, text) for i, text in enumerate((None, "", "  "))]
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_near_duplicates_take_odd_rows(spark, odd_docs):
    assert jaccard.near_duplicates(odd_docs).count() == odd_docs.count()
    assert jaccard.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = lambda k: " ".join(f"{k}w{i}" for i in range(40))
    rows = [(None, text("a")), (7, text("a")), (5, text("a") + " end"), (5, text("a") + " end"), (5, text("b"))]
    rows += [(None, text("c"))] * 3 + [(8, text("d"))] * 2 + [(9, None)]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(5, text("a") + " end"), (5, text("b")), (None, text("c")), (8, text("d")), (9, None)]
    assert Counter(map(tuple, kept)) == Counter(want)


def test_edited_passages_are_found_and_clean_texts_are_not(spark, odd_docs):
    rnd = random.Random(8)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(n))
    items = [(i, prose(40)) for i in range(5)] + [(9, None), (10, "short")]
    known = decontaminate.Passages(items)
    for item_id, text in items[:5]:
        edited = text[:50] + "X" + text[50:90] + text[92:]
        places = known.find(f"{prose(100)} {edited} {prose(30)}")
        assert [p[0] for p in places] == [item_id] and places[0][3] == 3
    assert not known.find(prose(2000))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.unionByName(spark.createDataFrame([(500, f"x {items[2][1].upper()}!", "s", 1, 1)], SCHEMA))
    assert [(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_passages(docs, benchmark).collect()] == [(500, 2, 0)]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == odd_docs.count()


def test_excerpts_and_short_items_are_found():
    rnd = random.Random(5)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(n))
    item = prose(200)
    known = decontaminate.Passages([(1, item), (2, "Who wrote it?"), (3, "of"), (4, prose(60))])
    words = item.split()
    for first in (0, 1, 77, 140):
        excerpt = " ".join(words[first : first + 60])
        before = prose(50) + " "
        (place,) = known.find(f"{before}{excerpt} {prose(50)}")
        # The pieces at both ends may reach past the excerpt within their edits, or miss up to a step of it.
        assert place[0] == 1 and place[3] <= 8
        assert -12 <= place[1] - len(before) <= 40 and -12 <= len(before + excerpt) - place[2] <= 40
        edited = excerpt[:150] + "X" + excerpt[151:]
        (again,) = known.find(f"{before}{edited} {prose(50)}")
        assert again[0] == 1 and 1 <= again[3] <= 9
    assert known.find(f"{prose(9)} {item} {prose(9)}")[0][3] == 0 and len(known.find(item)) == 1
    assert known.find("So: who  wrote it") == [(2, 4, 17, 0)]
    assert known.find("often who wrote its end") == []
    assert known.find("of") == [(3, 0, 2, 0)]
