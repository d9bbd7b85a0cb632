"""Corpus operators on small odd tables, against brute-force versions. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tablegrow.llm import exact_duplicates as exact_module
from tablegrow.llm import set_links, toxicity
from tablegrow.llm.bpe import PieceEncoder, read_tokenizer
from tablegrow.llm.chat import conversation_digests, escape, format_conversations, unescape
from tablegrow.llm.decontamination import find_benchmark_text, without_benchmark_text
from tablegrow.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from tablegrow.llm.graph import connected_components
from tablegrow.llm.main_text import blocks, extract_main_text
from tablegrow.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tablegrow.llm.packing import best_fit, pack_documents
from tablegrow.llm.quality import score_quality
from tablegrow.llm.text_arrays import split_words
from tablegrow.llm.token_counts import count_tokens
from tablegrow.llm.toxicity import score_toxicity, without_toxic_documents
from tablegrow.llm.url_rules import PAGE_RULES, judge_urls, labelled_urls

SCHEMA = "doc_id long, text string, `row` string, name string"
WORDS = [f"w{k}" for k in range(60)]


def _texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 30, 120]))) for _ in range(40)]
    near = [t.replace("w7 ", "W8 ", 1) for t in base]
    odd = [None, "", " ", "a  b\n c \t", "É é ß 漢字", "<|endoftext|> x", "x" * 50_000, base[0], base[0]]
    return [*base, *near, *odd, " ".join(rng.choices(WORDS, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "r", "n") for k, t in enumerate(_texts())] + [(None, "w1 w2", "r", None), (3, _texts()[3], "r", "n")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    docs.repartition(3).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@pytest.fixture(scope="module")
def labels(spark, docs):
    return spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, label int")


def test_pieces_give_the_library_s_tokens():
    encode = PieceEncoder(read_tokenizer())
    for text in filter(None, _texts()):
        ids = encode.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.packed(text), "<u4").tolist() == ids and encode.count(text) == len(ids)


def test_very_long_white_space_gives_the_library_s_tokens():
    encode = PieceEncoder(read_tokenizer())
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 1_500_000):
        ids = encode.library.encode(text, add_special_tokens=False).ids
        assert encode.packed(text) == np.array(ids, "<u4").tobytes() and encode.count(text) == len(ids)


def test_counts_and_packing_keep_every_token(docs):
    encode = PieceEncoder(read_tokenizer()).library
    want = sorted(len(encode.encode(t or "", add_special_tokens=False).ids) for t in [r["text"] for r in docs.collect()])
    assert sorted(r["n_tokens"] for r in count_tokens(docs).collect()) == want
    pieces = pack_documents(docs, window=256).collect()
    assert sum(p["length"] for p in pieces) == sum(want) + len(want)
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        end = 0
        for p in own:
            assert p["offset"] == end and len(p["ids"]) == 4 * p["length"]
            end += p["length"]
        assert end <= 256


def test_best_fit_takes_the_tightest_window():
    assert best_fit([6, 5, 4, 5], 10) == [(0, 0), (1, 0), (0, 6), (1, 5)]


@pytest.mark.parametrize("options", [{}, {"bucket_bits": 3, "block_chars": 20_000}])
def test_exact_duplicates_match_plain_grouping(stored, options):
    rows = [(r["doc_id"], r["text"] or "") for r in stored.collect()]
    got = exact_duplicates(stored, **options).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text in rows:
        sizes[hashlib.sha256(text.encode()).hexdigest()] = sizes.get(hashlib.sha256(text.encode()).hexdigest(), 0) + 1
    assert all(r["group_size"] == sizes[r["text_sha256"]] for r in got)
    assert sum(r["kept"] for r in got) == len(sizes)
    assert all(r["keep_id"] == max((i for i, t in rows if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"] and i is not None), default=None) for r in got)


def test_texts_stay_when_a_scan_is_split_anew(stored, monkeypatch):
    conf, store = stored.sparkSession.conf, exact_module.materialize

    def store_and_split_anew(*args):
        out = store(*args)
        conf.set("spark.sql.files.minPartitionNum", "1")
        return out

    monkeypatch.setattr(exact_module, "materialize", store_and_split_anew)
    try:
        kept = [r["text"] or "" for r in without_exact_duplicates(stored).collect()]
    finally:
        conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(kept) == sorted({r["text"] or "" for r in stored.collect()})


def test_near_duplicates_match_all_pairs(stored, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK", 2)
    rows = {r["doc_id"]: r["text"] or "" for r in stored.where("doc_id IS NOT NULL").collect()}
    sets = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    for r in near_duplicate_groups(stored).where("doc_id IS NOT NULL").collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_benchmark_text_is_found_word_for_word(spark, docs):
    long = _texts()[-1].split(" ")
    items = spark.createDataFrame([(7, " ".join(long[50:65])), (8, "É, É"), (None, None), (9, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in find_benchmark_text(docs, items).collect()}
    assert got[len(_texts()) - 1]["items"] == ["7"] and [tuple(s) for s in got[len(_texts()) - 1]["spans"]] == [(50, 65)]
    assert sum(r["n_hit"] > 0 for r in got.values()) == 1
    assert without_benchmark_text(docs, items).count() == docs.count() - 1


def test_chat_reads_back_and_trains_on_assistants_only(spark):
    hostile = "\\### : </turn>\n\\\\ <|endoftext|>"
    turns = [(1, 1, "assistant", hostile), (1, 0, "user", hostile), (2, 0, None, None), (None, None, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(rows)).collect()}
    both = f"user\n{hostile}\nassistant\n{hostile}\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(both.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(hostile), hashlib.sha256(hostile.encode()).hexdigest())
    assert got[2]["loss_chars"] == 0 and len(got) == 3 and unescape(escape(hostile)) == hostile


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.com/en/1", "https://www.example.com/en/1", "x", None, "http://notnet/es/", "http://a.net/fr/?q", "https://casino-bonus.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r) for r in judge_urls(pages, spark.createDataFrame(labelled_urls(), "url string, label int"), PAGE_RULES).orderBy("page_id").select("host", "rule", "verdict").collect()]
    assert got[:2] == [("a.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow")]
    assert [g[1] for g in got[2:]] == [None, None, None, "net/fr/", None] and got[-1][2] == "block"


def test_url_model_judges_names_it_has_not_seen(spark):
    # Made-up host names; none is among the labelled ones.
    bad = ["casino-royal", "win-casino", "sports-bets", "adult-zone", "cheap-pills", "pills4you", "spam-network", "ads-network", "ad-tracking",
           "hot-cams", "loans-now", "warez-land", "slots-king", "poker-stars", "porn-hub1", "torrent-bay"]
    good = ["ththon", "tiontion", "herald", "old-books", "river-walk", "kindergarten", "berlin-zeitung", "bread", "quilting", "chess", "therin",
            "opera-house", "mountain-bikes", "la-cocina", "violin", "stamps", "weather-now", "haven", "geology", "county-fair"]
    urls = [(name in bad, f"http://{before}{name}.example.org/en/77") for name in bad + good for before in ("", "www.", "m.")]
    assert not {u for _, u in urls} & {u for u, _ in labelled_urls()}
    pages = spark.createDataFrame([(k, u) for k, (_, u) in enumerate(urls)], "page_id long, url string")
    labelled = spark.createDataFrame(labelled_urls(), "url string, label int")
    blocked = [r["verdict"] == "block" for r in judge_urls(pages, labelled, {}).orderBy("page_id").collect()]
    found = [b for b, (is_bad, _) in zip(blocked, urls) if is_bad]
    wrong = [u for b, (is_bad, u) in zip(blocked, urls) if b and not is_bad]
    assert sum(found) >= 0.9 * len(found) and len(wrong) <= 0.02 * (len(urls) - len(found)), (sum(found), len(found), wrong)
    assert {r["verdict"] for r in judge_urls(pages, labelled.limit(0), {}).collect()} == {"allow"}


def test_main_text_leaves_the_furniture_out(spark):
    page = (
        "<title>t</title><nav><a href=x>menu</a></nav><div class='cookie-notice'>ok?</div><article><header class='post-header'><h1>Head</h1></header>"
        "<p>One &amp; <b>t</b>wo<br>three<p>four <a class='link' href='>'>five</a>.</article><div class=comments><article>me too</article></div><footer>f</footer>"
    )
    same = [f"<div class=x1>Call us</div><div class=x2>Story number {k}</div>" for k in range(40)]
    rows = [(k, "http://h.test/", p) for k, p in enumerate([page, None, "", "plain < text", *same])]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head One & two three four five." and got[1] == got[2] == "" and got[3] == "plain < text"
    assert got[10] == "Story number 6"


def _main_texts(spark, pages):
    """Main texts of (URL, HTML) pairs, in their order."""
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_main_text_judges_articles_and_their_surroundings_alike(spark):
    pages = [
        f"<article><p>Teaser {k}</p><p>Join our list</p><div class=box>Get the app</div></article><div class=story>Long story {k}</div>"
        for k in range(30)
    ]
    assert _main_texts(spark, [("http://a.test/", p) for p in pages]) == [f"Teaser {k} Long story {k}" for k in range(30)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body class='single no-sidebar'><p>The story</p></body>", "The story"),
        ("<div class='content with-sidebar'><article>The story</article></div><div class=sidebar>More</div>", "The story"),
        ("<article><h2 id=related-work>Related work</h2><p>Text</p><h2 id=search-methods>Search</h2></article>", "Related work Text Search"),
        ("<form id=search><div>The whole story</div><div class=ad>Buy</div></form>", "The whole story"),
        ("<div class=ad>Buy this and more</div><article>Short</article><div class=comments><article>Me</article> too, and so on</div>", "Short"),
    ],
)
def test_names_do_not_remove_what_wraps_the_main_text(page, text):
    assert " ".join(block for _, kept, block in blocks(page) if kept) == text


def test_main_text_outlives_copies_of_its_page(spark):
    stories = ["Story copied"] * 90 + [f"Story {k}" for k in range(25)]
    pages = [("http://c.test/", f"<div class=note>Call us</div><div class=story>{story}</div>") for story in stories]
    assert _main_texts(spark, pages) == stories


def test_a_long_repeated_notice_goes_and_a_short_story_stays(spark):
    notice = "We ask all readers to look at our terms. " * 16
    pages = [("http://a.test/", f"<article><p>{notice}</p><p>Story number {k} is short but its own text.</p></article>") for k in range(30)]
    assert _main_texts(spark, pages) == [f"Story number {k} is short but its own text." for k in range(30)]


def test_copies_that_differ_in_a_counter_count_once(spark):
    story = "A story that was fetched again and again. " * 5
    copies = [f"<article><p>{story}</p><p>Visit {k}</p></article>" for k in range(20)]
    others = [f"<article><p>Another story {k} with words of its own. Day {k}.</p><p>Visit {k}</p></article>" for k in range(6)]
    texts = _main_texts(spark, [("http://a.test/", p) for p in copies + others])
    assert all(story.strip() in text for text in texts[:20]) and all(f"Another story {k}" in text for k, text in enumerate(texts[20:]))


def test_main_text_leaves_out_what_small_sites_repeat(spark):
    two = [("http://d.test/", f"<div class=hint>Call us</div><div class=text>Story {k}</div>") for k in range(2)]
    single = [(f"http://e{k}.test/", f"<div class=legal>All rights reserved</div><div class=text>Tale {k}</div>") for k in range(12)]
    assert _main_texts(spark, two + single) == ["Story 0", "Story 1", *[f"Tale {k}" for k in range(12)]]


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(5)
    rows = []
    for k in range(240):
        words = rng.choices([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("na", "lo", "ri", "te")] + ["the"] * 9, k=40)
        if k % 4 == 0:
            words[5:7] = ["zorgle", "zorgle"]
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, known).collect()}
    assert all((got[k]["score"] >= 0.7) == (k % 4 == 0) for k in range(160, 240)) and got[900]["score"] < 0.7
    text = dict(rows)[200]
    assert {text[s["start"] : s["end"]] for s in got[200]["spans"]} == {"zorgle"}


def test_toxic_words_of_a_small_topic_are_learned(spark):
    rng = random.Random(5)
    rows = []
    for k in range(2400):
        words = rng.choices([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("na", "lo", "ri", "te")] + ["the"] * 9, k=40)
        if k % 4 == 0:
            words[5:8] = ["zorgle" if k % 240 else "quibbex"] * 3
        rows.append((k, " ".join(words)))
    known = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(2400) if k % 480], "doc_id long, label int")
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {r["doc_id"] for r in scored if r["score"] >= 0.7} == set(range(0, 2400, 4))


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_and_tagging_take_little_memory():
    texts = pa.array([" ".join(f"{k * n:x}" for k in range(400)) for n in range(1, 2001)])
    words = split_words(texts, set_links.WORD_BYTES)
    assert _peak(words.hashes) < 10 * len(words.data)
    begins = np.append(True, words.row[1:] != words.row[:-1])
    odds = np.random.default_rng(2).random(len(begins))
    assert _peak(lambda: toxicity.ToxicField().marginals(odds, begins)) < 60 * len(odds)


def test_tags_do_not_depend_on_the_block_size(monkeypatch):
    draw = np.random.default_rng(4)
    odds, begins = draw.random(500), np.append(True, draw.random(499) < 0.1)
    model = toxicity.ToxicField(change=np.array([[0.3, -0.2], [-0.4, 0.5]]))
    whole = model.marginals(odds, begins)
    for size in (1, 7, 499):
        monkeypatch.setattr(toxicity, "BLOCK_WORDS", size)
        assert all(np.allclose(x, y, rtol=1e-12) for x, y in zip(model.marginals(odds, begins), whole))


def test_quality_separates_junk(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(WORDS, k=50)) if k % 2 else "!!! " * rng.randint(20, 60)) for k in range(200)] + [(900, None), (901, "")]
    known = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, label int")
    got = {r["doc_id"]: r["score"] for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert all((got[k] >= 0.3) == bool(k % 2) for k in range(120, 200)) and 0 <= got[900] == got[901] <= 1


def test_filters_keep_all_columns_and_take_empty_tables(spark, stored, labels):
    items = spark.createDataFrame([], "item_id long, text string")
    for rows in (stored, stored.where("doc_id = -5")):
        for out in (
            without_exact_duplicates(rows), without_near_duplicates(rows), without_benchmark_text(rows, items),
            without_toxic_documents(rows, labels.where("label = 7")),
        ):
            assert out.columns == stored.columns and out.count() <= rows.count()
    empty = stored.where("doc_id = -5")
    assert pack_documents(empty).count() == count_tokens(empty).count() == score_quality(empty, labels).count() == 0
