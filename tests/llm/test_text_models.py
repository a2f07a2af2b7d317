"""URL filter, language identification, page text and chat formatting on small
rows that the tests make up."""

import hashlib
import random
import time

from pyspark.sql import functions as F

from adpair.llm import chat, frames, html, language, urls


def test_rules_and_classifier(spark):
    # Invented labels and URLs.
    labelled = [(f"https://{n}{i}.test/p", junk) for i in range(12) for n, junk in (("casino", 1), ("library", 0))]
    classifier = urls.fit_url_classifier(spark.createDataFrame(labelled, "url string, junk int"))
    rules = [urls.HostRule("allow", "com"), urls.HostRule("block", "shop.com", "/en/"), urls.HostRule("allow", "a.shop.com", "/en/")]
    rows = [(1, "http://B.Shop.COM/en/x?q=/", 7), (2, "https://a.shop.com/en/", 7), (3, "http://myshop.com/en/", 7),
            (4, "x://casino99.test/p#f", 7), (5, "https://library99.test/p", 7), (6, None, 7), (7, "no scheme", 7), (7, "no scheme", 7)]
    # Extra columns that clash with names used on the way.
    pages = spark.createDataFrame(rows, "page_id int, url string, features int").withColumn("host", F.lit("old"))
    found = [r.asDict() for r in urls.filter_urls(pages, classifier, rules).orderBy("page_id").collect()]
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found[:5]] == [
        ("b.shop.com", "/en/x", "shop.com/en/", "block"), ("a.shop.com", "/en/", "a.shop.com/en/", "allow"),
        ("myshop.com", "/en/", "com/", "allow"), ("casino99.test", "/p", None, "block"), ("library99.test", "/p", None, "allow")]
    assert [(r["host"], r["path"], r["rule"]) for r in found[5:]] == [("", "", None)] * 3
    assert {r["features"] for r in found} == {7}
    assert urls.filter_urls(pages.limit(0), classifier, rules).count() == 0


WORDS = {"en": "the of and with that river stone", "fr": "été être où là français leçon", "de": "straße über für schön größe"}


def _sentences(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 90))) for _ in range(n)]


def test_language_of_unseen_and_odd_texts(spark):
    rows = [(100 * k + i, text, lang) for k, lang in enumerate(WORDS) for i, text in enumerate(_sentences(lang, 80, lang))]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 34 !?", "en"), (903, "the river " * 30_000, None), (903, "the river " * 30_000, None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    network = language.trained_on(documents)
    found = language.identify_language(documents, network).collect()
    known = [r for r in found if r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found if r.doc_id in (900, 901, 902)] == ["und"] * 3
    assert [r.lang_pred for r in found if r.doc_id == 903] == ["en"] * 2
    assert language.identify_language(documents.limit(0), network).count() == 0


def test_language_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.identify_language(documents, language.trained_on(documents)).first().lang_pred == "und"


PAGE = """<!doctype html><html><head><title>Not this</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div>
<article><h1>A &lt;title&gt;</h1><p>One &amp; <b>tw</b>o<br>three   words<p>An open paragraph<div class="ad">Buy <b>now</b></div>
<ul><li>first</li></ul><script>var x="<p>no</p>";</script><p>End.</p></article>
<section id="comments"><article><p>A reader writes a rather long comment about all of this, much longer than the article.</p></article></section>
<footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "only words"), (5, "<article>" + "<p>word word</p>" * 20_000 + "</article>"), (4, "only words")]
    pages = spark.createDataFrame(rows, "page_id int, html string").withColumn("text", F.lit(0))
    weights = html.learn_weights([PAGE] * 5)
    found = [r.text for r in html.extract_text(pages, weights).orderBy("page_id").collect()]
    assert found[0] == "A <title>\n\nOne & two three words\n\nAn open paragraph\n\nfirst\n\nEnd."
    assert found[1:5] == ["", "", "only words", "only words"]
    assert found[5] == "\n\n".join(["word word"] * 20_000)
    assert html.extract_text(pages.limit(0), weights).count() == 0


def test_wrappers_named_like_asides_keep_their_article():
    story = "<h1>Title</h1><p>A story of several words.</p><div class=ad>Buy now</div><p>Its end.</p>"
    menu = "<nav>" + "<a href=/>Some part of the site</a>" * 20 + "</nav>"
    comments = "<section id=comments><article><p>" + "A reader writes more than the story has. " * 9 + "</p></article></section>"
    wrappers = [("<form id=f>", "</form>"), ('<div class="layout has-sidebar">', "</div>"), ('<html class="nav-open"><body>', "</body></html>"),
                ('<html class="nav-open"><form><div class="layout has-sidebar">', "</div></form></html>")]
    weights = html.learn_weights([PAGE] * 5)
    for start, end in wrappers:
        for page in (f"{start}{menu}<article>{story}</article>{comments}{end}", f"{start}{menu}<main>{story}</main>{end}{comments}",
                     f"<main>{menu}{start}<article>{story}</article>{comments}{end}</main>", f"{menu}{start}<div>{story}</div>{end}",
                     f"{start}{menu}<div>{story}</div>{end}"):
            tokens = html.tokens_of(page)
            first, last = html.best_region(tokens, weights)
            assert html.text_of(tokens[first:last]) == "Title\n\nA story of several words.\n\nIts end.", page


def test_broken_markup_takes_linear_time():
    for part in ("<a ", "<a<", "<!", "<a \"", "<script ", "</a", "<!--"):
        start = time.perf_counter()
        html.tokens_of(part * 50_000)
        assert time.perf_counter() - start < 10


def test_best_region_is_the_largest_sum():
    rng = random.Random(3)
    weights = {("<", "x"): -2.0, ("<", "y"): -0.5}
    for _ in range(200):
        tokens = [rng.choice([("text", "a b c"), ("text", "a"), ("<", "x"), ("<", "y")]) for _ in range(12)]
        value = lambda part: sum(len(v.split()) if k == "text" else weights[k, v] for k, v in part)
        start, end = html.best_region(tokens, weights)
        assert value(tokens[start:end]) == max(value(tokens[i:j]) for i in range(13) for j in range(i, 13))


def test_escape_is_reversible_and_leaves_no_control_string():
    rng = random.Random(5)
    parts = ["<", "|", ">", "\\", "[", "INST]", "</s>", "<|im_end|>", "\n", "a", ""]
    for _ in range(3000):
        role, text = ("".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(2))
        assert not any(c in chat.escape(text) for c in chat.CONTROL)
        assert chat.read_turns(chat.marked_turns([(role, text), ("user", text)])) == [(role, text), ("user", text)]


# Conversations made up for these tests.
TURNS = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (1, 3, "assistant", "no"),
         (2, None, None, "x"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (3, 0, "user", "")]


def test_conversations_read_back(spark):
    long = [(4, i, "assistant" if i % 2 else "user", f"turn {i} \\ <|") for i in range(300)]
    turns = spark.createDataFrame(TURNS + long, "conv_id long, turn int, role string, text string").withColumn("piece", F.lit(1))
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert set(found) == {1, 2, 3, 4}
    for conv_id, r in found.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text in TURNS + long if c == conv_id),
                     key=lambda t: (t[0] is not None, t))
        learned = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_template_that_rewrites_history():
    # Keeps only the last assistant text, as some templates do with reasoning.
    def template(turns):
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
        return "".join(f"[{role}:{text if role == 'user' or i == last else ''}]" for i, (role, text) in enumerate(turns))

    turns, text = [("user", "a"), ("assistant", "long"), ("user", "b"), ("assistant", "c")], ""
    replaced = []
    for i, turn in enumerate(turns):
        piece, start, end, back = chat.render_turn(template, turns[:i], turn)
        text = text[:len(text) - back] + piece
        replaced.append(back)
    assert text == template(turns)
    assert replaced[:3] == [0, 0, 0] and replaced[3] > 0


def test_templates_see_the_whole_conversation(spark):
    def system_last(turns):
        assert turns[0][0] == "system"
        last = max(i for i, (role, _) in enumerate(turns) if role == "user" or i == 0)
        return "".join(f"[{role}:{turns[0][1] if i == last else ''}{text}]" for i, (role, text) in enumerate(turns) if i)

    def first_changes(turns):
        return f"{len(turns) // 20}" + "".join(f"[{role}:{text}]" for role, text in turns)

    # A conversation made up for this test.
    turns = [("system", "be brief")] + [("assistant" if i % 2 else "user", f"turn {i}") for i in range(40)]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    for template in (system_last, first_changes, chat.marked_turns):
        text = ""
        for r in sorted(chat.format_conversations(rows, template).collect(), key=lambda r: r.position):
            text = text[:len(text) - r.replaced] + r.piece
            assert text == template(turns[:r.position + 1])
            assert r.piece[r.text_start:r.text_end] == turns[r.position][1] or template is system_last and r.position == 0


def test_a_worker_keeps_one_model_and_frees_it_for_other_operators():
    made = []
    model = lambda name: frames.kept_model(name, lambda: made.append(name) or {name})
    assert model("a") is model("a") and model("b") == {"b"} and frames._kept.keys() == {"b"}
    list(frames.sorted_groups(iter([]), "key", 1))
    assert not frames._kept and made == ["a", "b"]
