"""Corpus operators on small texts against plain Python, with odd rows in every table."""

import base64
import os
import string
import struct

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from meridian.llm import byte_bpe, html_text, lines, packing, passages, quality, simhash, token_counts
from meridian.llm.frames import BLANKS, run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
NOTICE = "All rights reserved by nobody."
PASSAGE = " ".join(f"shared{i}" for i in range(60))
# Invented texts; the odd ones are made to be odd.
TEXTS = [
    (1, f"{NOTICE}\nfirst own line\n{PASSAGE}"),
    (2, f"  {NOTICE.upper()} \nsecond own line"),
    (3, f"third\n{NOTICE}\n{NOTICE}\nshort\nshort"),
    (4, f"before it {PASSAGE} after it"),
    (5, None), (6, ""), (7, " \n\t "), (8, "one"),
    (9, "Ünïcödé 漢字仮名 🙂🙂 don't  stop\r\n\r\n12345 ###$$$ <|endoftext|> end "),
    (10, "x" * 5000), (11, "same text twice " * 30), (12, "same text twice " * 30),
    (13, "word " * 300_000), (None, f"{NOTICE}\nno id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in TEXTS], "doc_id long, text string, row string, kept int, id string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _by_id(df, column="row.doc_id"):
    return {r["doc_id"]: r for r in df.select(column, *[c for c in df.columns if c not in ("row", "doc_id")]).collect()}


def test_repeated_lines_stay_in_the_last_document(docs, empty):
    got = _by_id(lines.drop_repeated_lines(docs))
    assert [got[i]["kept"] for i in (1, 2, 3)] == [f"first own line\n{PASSAGE}", "second own line", TEXTS[2][1]]
    assert (got[3]["n_lines"], got[3]["n_dropped"], got[2]["n_dropped"]) == (5, 0, 1)
    assert got[None]["kept"] == "no id"
    assert (got[5]["kept"], got[5]["n_lines"]) == ("", 1) == (got[6]["kept"], got[6]["n_lines"])
    assert lines.drop_repeated_lines(empty).count() == 0


def test_lines_are_equal_but_for_ascii_case_and_outer_white_space(spark):
    notice, accented = "All Rights Reserved By Us", "\u00c9cole Sup\u00e9rieure De Paris"
    variants = [notice, f"\t{notice.upper()} \r", f"\x0b{notice.lower()}\f", accented, accented.replace("E", "e").replace("P", "p"), accented + "  ",
                accented.lower(), "\u212aelvin Degrees Of The Sun", "kelvin degrees of the sun", "\u00a0" + notice, "Too Short To Count", ""]
    texts = [(i % 9 if i % 11 else None, "\n".join(variants[(i * k) % len(variants)] for k in range(1, 2 + i % 5))) for i in range(40)]
    texts += [(3, None), (4, texts[4][1]), (None, texts[4][1])]
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    holders = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(BLANKS).translate(lower), set()).update({i} - {None})

    def stays(i, line):
        key = line.strip(BLANKS).translate(lower)
        return len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])

    result = lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    got = sorted((str(r["row"]["doc_id"]), str(r["row"]["text"]), r["kept"], r["n_dropped"]) for r in result.collect())
    parts = [(i, text, (text or "").split("\n")) for i, text in texts]
    assert got == sorted((str(i), str(text), "\n".join(x for x in part if stays(i, x)), sum(not stays(i, x) for x in part)) for i, text, part in parts)
    assert "posexplode" not in result._jdf.queryExecution().executedPlan().toString()  # Lines are taken apart once, before.


def test_repeated_passages_stay_in_the_first_document(docs, empty):
    got = _by_id(passages.drop_repeated_passages(docs))
    assert got[4]["kept"] == "before it after it" and got[4]["n_removed"] == 60
    assert (got[12]["kept"], got[12]["n_removed"], got[11]["n_removed"]) == ("", 90, 0)
    assert got[13]["n_words"] == 300_000 and got[13]["n_removed"] == 0
    assert got[1]["n_removed"] == got[5]["n_words"] == got[6]["n_words"] == got[7]["n_words"] == 0
    assert got[None]["n_removed"] == 0 and len(got) == len(TEXTS)
    assert passages.drop_repeated_passages(empty).count() == 0


def test_passages_of_every_length_and_place(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {1: words[:200], 2: ["a"] * 3 + words[20:69] + ["b"], 3: ["a"] * 3 + words[20:70] + ["b"], 4: words[150:400],
             5: ["c", *words[390:400], *words[:120], "d", *words[130:185]]}
    got = _by_id(passages.drop_repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")))
    first = {}
    for i, text in texts.items():
        for at in range(len(text) - 49):
            first.setdefault(tuple(text[at:at + 50]), i)
    for i, text in texts.items():
        gone = {k for at in range(len(text) - 49) if first[tuple(text[at:at + 50])] < i for k in range(at, at + 50)}
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(text) if k not in gone)
        assert got[i]["n_removed"] == len(gone)


def test_windows_with_one_equal_hash_are_still_told_apart(monkeypatch):
    import numpy as np
    texts = [" ".join([f"{name}{i}" for i in range(49)] + ["end"]) for name in "ab"]
    calls = []

    def colliding(words, length):
        """Every first hash sees the last word only, as if all others had collided; every second one all words."""
        calls.append(length)
        return words[length - 1:] if len(calls) % 2 else np.lib.stride_tricks.sliding_window_view(words, length).sum(axis=1, dtype=np.uint64)

    monkeypatch.setattr(passages, "run_hashes", colliding)
    (one,), (place_1,) = passages.windows_around(texts[0], np.array([3]), 50, 25)
    (other,), (place_2,) = passages.windows_around(texts[1], np.array([3]), 50, 25)
    assert one == other and place_1 >> 32 != place_2 >> 32 and place_1 & 0xFFFFFFFF == place_2 & 0xFFFFFFFF == 0


def test_token_counts_and_their_cache(spark, docs, empty):
    path, cache = f"{TOKENIZERS}/byte_bpe_50k.json", run_folder(spark, "cache")
    library = tokenizers.Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in TEXTS}
    got = _by_id(token_counts.count_tokens(docs, path, cache))
    assert {i: r["n_tokens"] for i, r in got.items()} == want
    assert got[9]["n_bytes"] == len(TEXTS[8][1].encode())
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t in TEXTS})
    again = _by_id(token_counts.count_tokens(docs.unionByName(docs.withColumn("text", F.lit("new text"))).where("doc_id < 3"), path, cache))
    assert again[1]["n_tokens"] > 0 and spark.read.parquet(cache).count() == stored + 1
    assert token_counts.count_tokens(empty, path, run_folder(spark, "cache")).count() == 0
    pieces = _by_id(token_counts.count_tokens(docs.where("doc_id IN (6, 8)"), f"{TOKENIZERS}/piece_bpe_32k.model", cache))
    assert pieces[6]["n_tokens"] == 0 < pieces[8]["n_tokens"]


def test_byte_level_ids_are_those_of_the_library(docs, empty):
    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_texts(docs, path)
    for i, r in _by_id(coded).items():
        text = dict(TEXTS)[i] or ""
        ids = library.encode_ordinary(text)
        assert bytes(r["tokens"]) == struct.pack(f"<{len(ids)}I", *ids) and bytes(r["decoded"]) == text.encode()
    again = byte_bpe.decode_tokens(coded.select("row.doc_id", "tokens"), path)
    assert bytes(_by_id(again)[9]["decoded"]).decode() == TEXTS[8][1]
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_near_copies_are_grouped_by_their_bits(spark, docs, empty):
    got = _by_id(simhash.near_duplicates(docs), "doc_id")
    assert got[5]["fingerprint"] == got[6]["fingerprint"] == got[7]["fingerprint"] == 0
    assert [got[i]["component_id"] for i in (5, 6, 7, 11, 12, 4, None)] == [5, 5, 5, 11, 11, 4, None]
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("node_rows", [1 << 14, 40])
def test_links_between_fingerprints_equal_all_comparisons(spark, node_rows):
    import random
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(300)}
    prints |= {p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for p in list(prints)[:200]}
    prints |= {p ^ 7 << draw.randrange(61) for p in list(prints)[:50]}
    known = {i: p for i, p in enumerate(sorted(prints))}
    frame = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in known.items()], "fingerprint long, id long")
    from meridian.llm.groups import connected_components
    got = {r["node"]: r["component_id"] for r in connected_components(simhash.fingerprint_links(frame, 2, node_rows)).collect()}
    low = dict.fromkeys(known)
    for i in known:
        low[i] = i
    changed = True
    pairs = [(a, b) for a in known for b in known if a < b and (known[a] ^ known[b]).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    assert {i: got.get(i, i) for i in known} == low


def test_packing_places_every_token_once(spark, empty):
    lengths = [(i, n) for i, n in enumerate([0, 1, 511, 512, 513, 8192, 8193, 20_000, *range(3, 900, 7)])] + [(None, 40), (900, None), (1, 5)]
    got = packing.pack_documents(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), shard_pieces=50).toPandas()
    placed = got[got["length"] > 0]
    assert placed["length"].sum() == sum(n or 0 for _, n in lengths) and set(got["doc_id"].dropna()) == {i for i, _ in lengths} - {None}
    for _, bin in placed.sort_values("offset").groupby("sequence_id"):
        ends = bin["offset"] + bin["length"]
        assert (bin["offset"].to_numpy()[1:] == ends.to_numpy()[:-1]).all() and bin["offset"].iloc[0] == 0
        assert ends.max() == bin["filled"].iloc[0] <= bin["capacity"].iloc[0] == min(c for c in packing.CAPACITIES if c >= ends.max())
    assert packing.pack_documents(empty.select("doc_id", F.lit(1).alias("n_tokens"))).count() == 0


def test_sizes_are_chosen_jointly_and_bins_shrink():
    import numpy as np
    draw = np.random.default_rng(3)

    def plain_cost(lengths):
        """Best fit that always opens the smallest size for a piece."""
        bins = []
        for length in lengths.tolist():
            fitting = [b for b in bins if b[0] - b[1] >= length]
            if not fitting:
                bins.append([min(c for c in packing.CAPACITIES if c >= length), 0])
                fitting = bins[-1:]
            min(fitting, key=lambda b: b[0] - b[1])[1] += length
        return sum(packing.sequence_cost(min(c for c in packing.CAPACITIES if c >= used)) for _, used in bins)

    grown = shrunk = 0
    costs = []
    for lengths in (draw.integers(300, 420, 900), draw.integers(1, 2000, 700), np.minimum(8192, draw.lognormal(6, 1, 900)).astype(int) + 1, np.full(50, 700)):
        lengths = np.minimum(np.sort(lengths)[::-1], 8192)
        bins, offsets, capacity, filled, opened = packing.best_fit(lengths, packing.CAPACITIES)
        assert np.array_equal(np.bincount(bins, lengths), filled) and (filled <= capacity).all() and (capacity <= opened).all()
        first = np.array(packing.CAPACITIES)[np.searchsorted(packing.CAPACITIES, lengths[np.unique(bins, return_index=True)[1]])]
        grown, shrunk = grown + (opened > first).sum(), shrunk + (capacity < opened).sum()
        costs.append(sum(map(packing.sequence_cost, capacity.tolist())) / plain_cost(lengths))
    assert grown > 0 and shrunk > 0
    # Where short pieces fill every gap, as in the second case, sizes matter little.
    assert costs[0] < 0.95 and max(costs) < 1.005 and sum(costs) < 3.9, costs


def test_quality_rules_find_what_labels_show(spark, docs, empty):
    # Invented documents: every fourth is full of symbols and labelled as low quality.
    made = [(i, " ".join(f"word{i}x{k}" + "###" * (i % 4 == 0) for k in range(30))) for i in range(400)]
    labels = spark.createDataFrame([(i, 0 if i % 4 == 0 else 1) for i in range(300)] + [(None, 0), (5, None)], "doc_id long, quality int")
    got = _by_id(quality.judge(spark.createDataFrame(made, "doc_id long, text string"), labels), "doc_id")
    assert {i for i, r in got.items() if not r["kept"]} == {i for i in range(400) if i % 4 == 0}
    odd = _by_id(quality.judge(docs, labels.where("false")), "doc_id")
    assert odd[5]["n_words"] == 0 and odd[5]["base_failed"] and odd[11]["n_repeat_words"] == 90 and odd[13]["n_repeat_words"] == 300_000
    assert odd[3]["n_dup_lines"] == 2 and not odd[4]["base_failed"] and odd[4]["kept"]
    assert quality.judge(empty, labels).count() == 0


def test_quality_rules_see_short_runs_of_one_word(spark):
    # Invented documents: every fourth repeats each word a few times, without any repeated run of eight words.
    made = [(i, " ".join(f"word{i % 10}x{k // 4 if i % 4 == 0 else k}" for k in range(10, 50))) for i in range(400)]
    labels = spark.createDataFrame([(i, 0 if i % 4 == 0 else 1) for i in range(300)], "doc_id long, quality int")
    got = _by_id(quality.judge(spark.createDataFrame(made, "doc_id long, text string"), labels), "doc_id")
    assert {i for i, r in got.items() if not r["kept"]} == {i for i in range(400) if i % 4 == 0}
    assert (got[0]["n_same_words"], got[0]["n_repeat_words"], got[1]["n_same_words"]) == (29, 0, 0)


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    prose = [f"Sentence {i}, with enough words in it to be prose; and more." for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in prose)
    pages = {
        1: f"<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1>{body}</article><footer>Imprint, 2020.</footer></body>",
        2: f"<div class='cookie-notice'>We use cookies, fine?</div><div><h2>A & B</h2>{body}</div><div id=comments><p>I, for one, like it.</p></div>",
        3: f"<script>x='<p>no</p>'</script><main><h1>A &#38;\n B<br></h1>{body.replace('</p>', '')}</main><form><p>Name, please.</p></form>",
        4: None, 5: "", 6: "<p", 7: "<div>" * 3000,
    }
    got = {r["page_id"]: r["main_text"] for r in html_text.extract_main_text(
        spark.createDataFrame(list(pages.items()), "page_id long, html string")).select("row.page_id", "main_text").collect()}
    assert got[1] == got[2] == got[3] == " ".join(["A & B", *prose])
    assert got[4] == got[5] == got[7] == ""


def test_main_text_keeps_lists_tables_and_captions():
    prose = "A long sentence, with many words; and some marks. " * 10
    parts = ["Title", prose.strip(), "first item", "second item", "cell", "7", "A caption", prose.strip(), "term", "meaning"]
    article = ("<h1>{}</h1><p>{}</p><ul><li>{}<li>{}</ul><table><tr><td>{}</td><td>{}</td></tr></table>"
               "<figure><img src=x><figcaption>{}</figcaption></figure><p>{}</p><dl><dt>{}<dd>{}</dl>").format(*parts)
    menu = "<div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>"
    for holder in ("article", "main", "div", "section"):
        page = f"<body>{menu}<div><{holder}>{article}</{holder}></div><footer>Imprint</footer></body>"
        assert html_text.main_text(page) == " ".join(parts), holder
    one_paragraph = f"<body>{menu}<div><p>{prose}</p><ol><li>only item</ol></div></body>"
    assert html_text.main_text(one_paragraph) == f"{prose}only item"
    layout = f"<table><tr><td>{menu}</td><td><p>{prose}</p><ol><li>only item</ol></td></tr></table>"
    assert html_text.main_text(layout) == f"{prose}only item"


def test_main_text_survives_marked_wrappers():
    prose = "A long sentence, with many words; and some marks. " * 5
    text = f"<h1>Title</h1><p>{prose}</p>"
    # Invented comments, longer than the article.
    comments = "<div id=comments><ol>" + f"<li class='comment even'><article class=comment-body><p>{prose * 2}</p></article>" * 3 + "</ol></div>"
    around = "<nav><a href=x>Home</a></nav>", f"{comments}<aside class=related><article><p>Read this, too.</p></article></aside><footer>Imprint.</footer>"
    for wrapper in ("form id=aspnetForm", "div class='layout has-sidebar'", "div class='post comments-open'", "div class=page-widget", "div"):
        for holder in ("article", "main", "article class='post comments-open'"):
            article = f"<{holder}>{text}</{holder.split()[0]}>"
            page = f"<body><{wrapper}>{around[0]}{article}{around[1]}</{wrapper.split()[0]}></body>"
            assert html_text.main_text(page) == f"Title {prose.strip()}", (wrapper, holder)
        page = f"<body><{wrapper}>{around[0]}<div>{text}</div></{wrapper.split()[0]}><footer>Imprint.</footer></body>"
        assert html_text.main_text(page) == f"Title {prose.strip()}", wrapper
    nested = f"<form><div class=page-widget><div class='search-page'>{text}</div></div></form>"
    assert html_text.main_text(nested) == f"Title {prose.strip()}"
    short = f"<form><article><p>Short news.</p></article><div class=cookie-notice><p>{prose}</p></div></form><footer>{prose}</footer>"
    assert html_text.main_text(short) == "Short news."


def test_main_text_goes_on_after_empty_and_unclosed_elements():
    prose = "A long sentence, with many words; and some marks. " * 5
    for odd in ("<svg width='1' />", "<math/>", "<svg><title/><path d='M0'/></svg>", "<svg>a<svg>b</svg>c</svg>", "<canvas>", "<iframe src=x>",
                "<svg viewBox='0 0 1 1'>", "<title-bar></title-bar>", "<select-one></select-one>", "<object><object>x</object>y</object>",
                "<script>'<svg>'</script>", "<style-guide/>"):
        for after in ("", "<svg>unseen</svg><canvas>unseen</canvas><iframe></iframe>"):
            page = f"<article><p>{prose}</p>{odd}<p>The rest.</p>{after}<p>The end.</p></article>"
            assert html_text.main_text(page) == f"{prose}The rest. The end.", (odd, after)
    for name in ("script", "style", "title", "textarea"):
        assert html_text.main_text(f"<p>{prose}</p><{name}>unseen<p>unseen</p>") == prose.strip()


def test_main_text_keeps_parts_with_names_like_surroundings():
    prose = "A long sentence, with many words; and some marks. " * 5
    parts = ["<h2 id='search-options'>{}</h2>", "<h2 id=navigation>{}</h2>", "<p class='share-price'>{}</p>", "<div class='alert-level'>{}</div>",
             "<table class=search-results><tr><td>{}</td></tr></table>", "<div class='entry-header'>{}</div>", "<h3 class='related'>{}</h3>"]
    # Invented notices and menus inside the article.
    left_out = ["<div class=ad>{}</div>", "<div class='share-buttons'>{}</div>", "<p class=advert>{}</p>", "<div id=comments-list>{}</div>", "<nav>{}</nav>"]
    for part in parts:
        page = f"<article><p>{prose}</p>{part.format('Kept text')}<p>{prose}</p></article>"
        assert html_text.main_text(page) == f"{prose}Kept text {prose.strip()}", part
    for part in left_out:
        page = f"<article><p>{prose}</p>{part.format('Left out')}<p>{prose}</p></article>"
        assert html_text.main_text(page) == f"{prose}{prose.strip()}", part
    for header in ("entry-header", "post-header", "article-header"):
        page = f"<div class=site-header>Our shop</div><div class=post><div class='{header}'><h1>Title</h1></div><div><p>{prose}</p></div></div>"
        assert html_text.main_text(page) == f"Title {prose.strip()}", header


def test_main_text_of_no_pages_and_of_clashing_columns(spark):
    pages = spark.createDataFrame([("<p>Some text, at least.</p>", 1, "x")], "html string, main_text int, row string")
    found = html_text.extract_main_text(pages)
    assert [(r["main_text"], r["row"]["main_text"], r["row"]["row"]) for r in found.collect()] == [("Some text, at least.", 1, "x")]
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_remembered_pieces_outlive_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY_PIECES", 2)
    asked = []
    known = token_counts.LedPieces(lambda piece: asked.append(piece) or len(piece))
    assert [known[piece] for piece in ("a", "bb", "ccc", "a", "dddd", "a", "bb")] == [2, 3, 4, 2, 5, 2, 3]
    assert asked == [" a", " bb", " ccc", " dddd", " bb"]
