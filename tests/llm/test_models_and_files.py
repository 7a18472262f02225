"""Token files, chat format, page text and toxicity on small tables with odd rows."""

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsrare.llm import packing
from dnsrare.llm.chat_format import format_conversations, read_turns, trained_texts, turn_records, unknown_layouts
from dnsrare.llm.html_text import extract_text, fit_weights, main_text
from dnsrare.llm.id_codec import BlockError, decode_block, encode_block
from dnsrare.llm.token_files import TOKENIZER_FILE, folded_pieces, tokenized
from dnsrare.llm.token_pieces import PieceTokenizer, spaced_pieces
from dnsrare.llm.toxicity import fit_toxicity, held_out, score_toxicity


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 5000, list(range(3000)), np.random.default_rng(0).integers(0, 2**32, 3000),
    np.random.default_rng(1).zipf(1.5, 200_000) % 49_408])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    block = encode_block(ids)
    assert (decode_block(block) == ids).all()
    if len(ids) > 100_000:
        assert len(block) < len(ids)  # under 8 bits an id
    if len(ids):
        with pytest.raises(BlockError):
            decode_block(block[:-3])
        with pytest.raises(BlockError):
            decode_block(block[:len(block) // 2] + bytes([block[len(block) // 2] ^ 255]) + block[len(block) // 2 + 1:])


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = ["Hello, wörld! it's 3.50€", None, "", "  \n ", "ÉTÉ Straße, éte ΣΑΣ İx", "don't stop. the the, <|endoftext|> <|x", "a b​c ½²", "word " * 3000,
             "<|ENDOFTEXT|> A<|EndOfText|>. B<|endoftext|>C"]
    rows = [(i * 3 - 5, t) for i, t in enumerate(texts)]
    got = sorted(tokenized(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path).collect())
    start, want = 0, []
    for doc_id, text in rows:
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert tokenized(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_plain_words_need_no_patterns():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        pieces = PieceTokenizer(file.read())
    whole = Tokenizer.from_file(path)
    texts = ["Été, ÇA va? naïveté×deux ÷, İstanbul e\u0301te\u0301. straße!", "it's l'été; x1 </w> Ünwahrscheinlichkeit é\u0301,", ""]
    ids, sizes = pieces.texts(*folded_pieces(pa.array(texts)), 1)
    expected = [[*whole.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(e) for e in expected]
    words = [" unwahrscheinlich", "Élève"]
    assert [np.frombuffer(found, "<u4").tolist() for found in pieces._encode_words(words).values()] == [
        whole.encode(word, add_special_tokens=False).ids for word in words]


def test_words_are_cut_from_the_marks_behind_them():
    from tokenizers import Tokenizer

    pieces, ends = spaced_pieces(pa.array(["word### naïve% it's", "(word)\n\"Été\" <|endoftext|>"]))
    assert pieces.to_pylist() == ["word", "###", " naïve", "%", " it's", "(word", ")", "\n\"Été", "\"", " <|endoftext|>"]
    assert ends.tolist() == [5, 10]
    # Made-up texts in which every mark of ASCII stands before and behind letters, white space and other marks.
    parts = [*map(chr, range(33, 48)), *":;<=>?@[\\]^_`{|}~", *" \t\n\x1f\u00a0é×7", " ", " ", "ab", "Ça", "s", "\u0301", "<|endoftext|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, 40)) for _ in range(1500)]
    for name, cut in ((TOKENIZER_FILE, folded_pieces), (packing.TOKENIZER_FILE, spaced_pieces)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            tokenizer = PieceTokenizer(file.read())
        whole = Tokenizer.from_file(path)
        ids, sizes = tokenizer.texts(*cut(pa.array(texts)), 1)
        for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert found.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1], text


def test_chat_texts_read_back(spark):
    # Made-up turns that imitate the template and its escapes.
    hard = "\\h ### user: </turn>\n \\b\\\\e :\\c #### <"
    rows = [(1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "odd: role", None), (1, 3, "assistant", "ü"),
            (2, None, None, ""), (3, 0, "user", "x"), (3, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conversation_id: r for r in format_conversations(turn_records(table)).select(
        "conversation_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_texts(F.col("segments")).alias("trained")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", hard), ("assistant", hard), ("odd: role", ""), ("assistant", "ü")]
    assert got[1].trained == [hard, "ü"]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and len(got[3].turns) == 2


def test_chat_layouts_are_recognized(spark):
    # Records as different public datasets lay them out, with made-up texts.
    table = spark.createDataFrame([
        (1, '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":7}'),
        (2, '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}'),
        (3, '{"prompt":"q","completion":"a"}'), (4, '{"instruction":"q","input":"","output":"a"}'), (5, '{"body":"q"}')],
        "conversation_id int, json string").selectExpr("conversation_id", "0 AS position", "parse_json(json) AS record")
    got = {r.conversation_id: r.formatted for r in format_conversations(table).collect()}
    assert set(got) == {1, 2, 3, 4} and set(got.values()) == {"### user: q</turn>\n### assistant: a</turn>\n"}
    assert unknown_layouts(table).first().n_records == 1


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title><script>var a="<p>";</script></head><body><nav><ul><li><a href=x>Home now</a></ul></nav>
    <div class="cookie notice">We use cookies</div><{0}><h1>Head&amp;line</h1><p>Fi<b>rst</b> words
    go&nbsp;on here<br>next<p>Second part &lt;b&gt; goes on.<form>Mail <input></form><p>Third part is short.</{0}>
    <div id="comments"><p>Nice text, many words by a reader who liked it.</p></div><footer>&copy; all</footer></body></html>"""
    pages = spark.createDataFrame(
        [(i, "u", page.replace("{0}", "article")) for i in range(20)] + [(30, None, page.replace("{0}", "div")), (31, "u", None), (32, "u", ""), (33, "u", "<nav>x</nav>")],
        "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages, fit_weights(pages)).collect()}
    want = "Head&line First words go on here next Second part <b> goes on. Third part is short."
    assert got[0] == got[30] == want and got[31] == got[32] == got[33] == ""


def _page_texts(spark, bodies):
    """Texts of pages, with weights learned from plain marked articles."""
    plain = "<body><nav><a>Home now</a></nav><article><h1>Head</h1><p>Some words of an article.</p></article><div>Other words</div><footer>all</footer></body>"
    learn = spark.createDataFrame([(i, "u", plain) for i in range(40)], "page_id long, url string, html string")
    pages = spark.createDataFrame([(i, "u", f"<html>{body}</html>") for i, body in enumerate(bodies)], learn.schema)
    return [r.text for r in extract_text(pages, fit_weights(learn)).orderBy("page_id").collect()]


def test_long_boxes_do_not_part_an_article(spark):
    lead, rest, box = "lead " * 30, "rest " * 60, "<aside><p>" + "letter " * 80 + "</p></aside>"
    parts = [(lead, rest), (rest, lead)]
    bodies = [f"<body><{tag}><h1>Head</h1><p>{a}</p>{box}<p>{b}</p></{tag}></body>" for tag in ("article", "div") for a, b in parts]
    assert _page_texts(spark, bodies) == [" ".join(f"Head {a}{b}".split()) for _ in range(2) for a, b in parts]


def test_layout_names_do_not_hide_an_article(spark):
    text = "<h1>Head</h1><p>" + "word " * 20 + "</p>"
    shown = ['<div class="overflow-hidden">{}</div>', '<div aria-hidden="false">{}</div>', '<div class="content no-sidebar">{}</div>',
             '<article class="post comments-open">{}</article>', '<div class="search widget"><article class="share">{}</article></div>',
             '<div data-note="hidden" title="class=ad">{}</div>', '<main id="newsletter">{}</main>']
    left_out = ["<div hidden>{}</div>", '<div aria-hidden="true">{}</div>', '<div style="color:red; display: none">{}</div>',
                '<div class="box newsletter-box">{}</div>', '<div id="site-nav">{}</div>']
    got = _page_texts(spark, [f"<body class='has-sidebar'>{p.format(text)}</body>" for p in shown + left_out])
    assert got == [" ".join(["Head", *["word"] * 20])] * len(shown) + [""] * len(left_out)


def test_nothing_but_boxes_is_cut_from_a_marked_article(spark):
    # Made-up pages: headings' ids, words beside paragraphs, and odd markup.
    words = "word " * 30
    inside = {
        '<section id="related-work"><h2 id="cookies">Two</h2><p>three</p></section><div id="form-validation">four</div>': "Two three four",
        "<div>a tail of just six words</div>": "a tail of just six words",
        "<table><tr><td></td><td></td><td></td><td><i></i>cell</td></tr></table>": "cell",
        "<p title=it's>plain</p><p class='x' title=\"a>b\">quoted</p>": "plain quoted",
        "R&<b>amp;</b>D &amp;amp; &eacute;": "R&amp;D &amp; \u00e9",
        '<div class="ad">buy</div><div class="Comments list">nice</div><div role="search">find</div>rest': "rest",
    }
    got = _page_texts(spark, [f"<body><article><p>{words}</p>{extra}</article><footer>all</footer></body>" for extra in inside])
    assert got == [f"{words}{text}" for text in inside.values()]


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="', "<!", "<script ", "</b>", "<div>", "<div></b>", "&", "<p class=x"])
def test_malformed_pages_take_linear_time(part):
    began = time.process_time()
    main_text("<article>words of it " + part * (1_000_000 // len(part)), {})
    assert time.process_time() - began < 10


def test_toxicity_on_held_out_documents(spark):
    # Stand-ins for insults and prose.
    rng = np.random.default_rng(3)
    texts = [" ".join(["bad%d" % rng.integers(4)] * (i % 3 == 0) + ["the w%d," % k for k in rng.integers(0, 300, 30)]) for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(900, None)], "doc_id long, toxic int")
    scores = score_toxicity(docs, fit_toxicity(docs, labels)).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert len(scores) == 902 and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.held and r.doc_id < 900]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.95
    for known in (labels.limit(0), labels.filter("toxic = 0"), labels.filter("toxic = 1")):
        scores = score_toxicity(docs, fit_toxicity(docs, known))
        assert scores.filter("score BETWEEN 0 AND 0.499").count() == 902
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
