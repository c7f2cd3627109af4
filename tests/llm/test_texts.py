"""Text operators against brute force on small texts that the tests make up, odd rows included."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from gridledger.llm import jaccard_join, page_text, pii, repeated_bytes, sentence_spans, toxicity
from gridledger.llm.shingles import shingle_set
from gridledger.llm.string_sort import string_ranks

SCHEMA = "doc_id long, text string, extra_id string, n_removed int"


def frame(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts, start)], SCHEMA)


def near_copies(seed, words=2000):
    """Made-up word lists: bases with edited copies, plus unrelated texts."""
    rng = random.Random(seed)
    pick = lambda: f"w{rng.randrange(words)}"
    texts = []
    for size, copies in ((40, 12), (150, 40)):
        base = [pick() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(size // 12)):
                copy[rng.randrange(size)] = pick()
            texts.append(" ".join(copy))
    return texts + [" ".join(pick() for _ in range(60)) for _ in range(20)] + texts[:6]


def test_queries_of_a_group_meet_its_members_in_blocks(spark):
    met = spark.createDataFrame([(i, 10, 7, i < 5) for i in range(405)] + [(1, 10, 8, True)],
                                "id long, n long, grp long, member boolean")
    tasks = {}
    for r in jaccard_join.query_blocks(met, 500).collect():
        tasks.setdefault((r.grp, r.block), {True: [], False: []})[r.member].append(r.id)
    assert tasks.pop((8, 0)) == {True: [1], False: []}
    assert len(tasks) == 8 and all(sorted(t[True]) == list(range(5)) and len(t[False]) < 100 for t in tasks.values())
    assert sorted(i for t in tasks.values() for i in t[False]) == list(range(5, 405))


@pytest.mark.parametrize("words, similarity, shingles", [(3, "9/10", None), (5, "4/5", None), (3, "9/10", 300), (5, "4/5", 300)])
def test_components_match_all_pairs(spark, monkeypatch, words, similarity, shingles):
    if shingles:
        monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", shingles)
    texts = near_copies(3) + [None, "", " \n", "two words", "Two  WORDS", "other words"]
    sets, root = [shingle_set(t, words) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b, True))
            if both and Fraction(both, len(a) + len(b) - both) >= Fraction(similarity):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = jaccard_join.similar_components(frame(spark, texts), words=words, similarity=similarity).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_one_of_each_group_stays(spark):
    docs = frame(spark, ["a b c d e f g", "A b c d e f g", None, None, "h"]).union(frame(spark, ["no id"]).selectExpr(
        "cast(null as long)", "text", "extra_id", "n_removed"))
    kept = jaccard_join.keep_first_of_near_duplicates(spark, docs, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "3", "4", "None"]
    assert kept.columns == docs.columns


def test_repeated_ids_stay_once_and_link_all_their_texts(spark):
    # Made-up rows: 1 is there twice, and 2 has a copy of the text of 1 and one of the text of 3.
    texts = ["a b c d e f g", "h i j k l m n", "o p q r s t u"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (2, texts[1] + " x y z v w 1 2 3 a b c d e f g h i j"),
            (3, texts[1] + " x y z v w 1 2 3 a b c d e f g h i j k"), (4, texts[2]), (4, texts[2]), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    kept = jaccard_join.keep_first_of_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, texts[0]), (4, texts[2]), (5, None)]


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé ") for _ in range(70))
    texts = [None, "", "short", passage + "one", "two" + passage, "x" * 90, passage, passage, "y" + passage[5:] * 2,
             "".join(rng.choice("abc") for _ in range(300))]
    length, raw = 66, [(t or "").encode() for t in texts]
    seen, again = set(), set()
    for b in raw:
        for k in range(len(b) - length + 1):
            (again if b[k:k + length] in seen else seen).add(b[k:k + length])
    expected = {}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            gone[k:k + length] |= b[k:k + length] in again
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        expected[i] = (bytes(np.frombuffer(b, np.uint8)[~gone]), len(b), int(gone.sum()), spans)
    got = repeated_bytes.remove_repeated_bytes(frame(spark, texts), length=length).collect()
    assert {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected


@pytest.mark.parametrize("length", [40, 67, 200])
def test_string_ranks_follow_byte_order(length):
    rng = random.Random(length)
    base = bytes(rng.choice(b"ab\xf0") for _ in range(300))
    copies = [base[:k] + bytes([rng.randrange(256)]) + base[k + 1:] for k in range(0, 300, 9)]
    data = b"".join(copies) + b"a" * 400 + base
    starts = np.array(rng.sample(range(len(data) - length + 1), 4000))
    strings = [data[s:s + length] for s in starts]
    smaller = {s: i for i, s in reversed(list(enumerate(sorted(strings))))}
    assert string_ranks(data, starts, length).tolist() == [smaller[s] for s in strings]
    assert len(string_ranks(b"", starts[:0], length)) == 0


def test_repeated_passages_go_except_first(spark):
    shared = "The first shared sentence has quite a few words in it. The second one has about as many words as that. "
    texts = [shared + "Own end.", "Own start here. " + shared + "Other end.", shared, None, "", "No repeats at all."]
    got = sentence_spans.remove_repeated_passages(frame(spark, texts), count_cols=("s", "r")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "Own start here. Other end.", "", None, "", texts[5]]
    assert [r.r for r in got] == [0, 2, 2, 0, 0, 0]


def test_repeated_passages_equal_brute_force(spark):
    # Made-up texts of sentences from a small stock, so that runs repeat within and across texts; one row is there twice.
    rng = random.Random(5)
    stock = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 18))) + rng.choice([".", "?", '."', "\n"])
             for _ in range(25)]
    texts = [[rng.choice(stock) for _ in range(rng.randrange(12))] for _ in range(60)]
    seen, expected = set(), []
    for sentences in texts:
        gone, n = set(), len(sentences)
        runs = [(i, next((j for j in range(i + 2, n + 1) if sum(len(s.split()) for s in sentences[i:j]) >= 20), None))
                for i in range(n)]
        for i, j in [(i, j) for i, j in runs if j] or [(0, n)] * bool(n):
            run = " ".join(sentences[i:j]).split()
            # Line ends count as white space, so a run is told by its words and where its sentences end.
            gone |= set(range(i, j)) if tuple(run) in seen else set()
            seen.add(tuple(run))
        expected.append(" ".join("".join(s + " " for i, s in enumerate(sentences) if i not in gone).split()))
    docs = frame(spark, ["".join(s + " " for s in t) for t in texts])
    got = sentence_spans.remove_repeated_passages(docs.union(docs.where("doc_id = 7"))).collect()
    assert len(got) == 61 and all(" ".join(r.text.split()) == expected[r.doc_id] for r in got)


def test_sentences_end_in_every_script_and_long_ones_at_commas(spark):
    cases = ['One "a." |Two. |Three', "今天天气很好。|我们去公园玩！|「你好。」|他说，再见。", "यह पहला वाक्य है। |यह दूसरा है।", " \nx\n|y, z\n",
             "one two, " + "three " * 20 + "four; |five.", "v1.2 is at a.com now. |Ok"]
    cases[4] = cases[4].replace("two, ", "two, |")
    for case in cases:
        text = case.replace("|", "")
        places = sentence_spans.split_text(text)[2]
        assert [text[a:b] for a, b in zip(places[:-1], places[1:])] == case.split("|")
    shared = "这个公园很大，里面有许多树。孩子们每天下午都来这里玩。"
    got = sentence_spans.remove_repeated_passages(frame(spark, [f"你好。{shared}", f"再见。{shared}", "word " * 500_000]))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [f"你好。{shared}", "再见。", "word " * 500_000]


def test_surrogates_keep_kind_format_and_identity(spark):
    # All names, numbers and addresses are made up for the test.
    texts = ["Mr. John Smith, john.smith@site.org, +1 (017) 555-7713", "John Smith 4417-4672-1060-7149 and 4417467210607149",
             "JOHN.SMITH@SITE.ORG from 213.174.22.103", "released 2024-01-02 as 1.2.3", None, "", "Анна Петрова"]
    out = [r.text for r in pii.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    assert out[3:6] == texts[3:6]
    for gone in ("John", "Smith", "site.org", "555-7713", "4417", "213.174", "Анна", "Петрова"):
        assert not any(gone.lower() in (t or "").lower() for t in out)
    assert out[0].split(", ")[0].removeprefix("Mr. ") == " ".join(out[1].split()[:2])
    assert out[0].split(", ")[1] == out[2].split()[0]
    assert out[1].split()[2].replace("-", "") == out[1].split()[4]
    assert out[6].split()[0] in pii.GIVEN_NAMES["female cyrillic"]


def test_names_are_found_in_many_forms_and_at_every_mention(spark):
    # All names and numbers are made up for the test.
    texts = ["Priya Raman and Wei Zhang", "John McDonald", "Mary O'Neil's dog", "Jean-Luc Martin", "020 7946 0018",
             "GB82WEST12345698765432 is GB82 WEST 1234 5698 7654 32", "John Smith called. Smith said that John left. Blacksmiths",
             "Robert F. Miller saw Karl von Linden", "In May Peter ate ABC12 at NATO, 2024-01-02; Smith did not", "Dr. who? " * 50_000]
    out = [r.text for r in pii.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    for gone in "Priya Raman Wei Zhang McDonald Mary Neil Luc Martin 7946 0018 12345698 Miller Robert Karl Linden".split():
        assert not any(gone in t for t in out)
    assert out[2].endswith("'s dog") and out[8:] == texts[8:]
    given, family = out[6].split()[:2]
    assert out[6] == f"{given} {family} called. {family} said that {given} left. Blacksmiths"
    compact, spaced = out[5].split(" is ")
    assert compact == spaced.replace(" ", "") and compact.startswith("GB82WEST")


def test_surrogates_stay_distinct_when_room_is_short(spark):
    entities = spark.range(1000).selectExpr("'ssn' as kind", "lpad(cast(id as string), 3, '0') as entity")
    got = pii.surrogate_dictionary(entities, "key").collect()
    assert len({r.entity for r in got}) == len({r.surrogate for r in got}) == 1000
    assert not {r.entity for r in got} & {r.surrogate for r in got}


def test_toxicity_is_learned_and_keeps_clean_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("red blue green tree house road".split()) for _ in range(20))
             + (" grumblefoo" if i % 5 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows[:150], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows[:150]] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = model.scores([t for _, t in rows[150:]] + [None, ""])
    assert [s >= 0.5 for s in scores] == [i % 5 == 0 for i, _ in rows[150:]] + [False, False]
    unlabelled = toxicity.fit(docs, labels.limit(0)).scores(["you idiot", "a tree"])
    assert unlabelled[0] >= 0.5 > unlabelled[1]


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.3
    vote = lambda accuracy: np.where(rng.random(4000) < accuracy, truth, ~truth).astype(float)
    echo = vote(0.6)
    posterior = toxicity.label_model(np.stack([echo, echo, echo, vote(0.85), vote(0.85), vote(0.9)], 1), vote(0.9))
    assert ((posterior > 0.5) == truth).mean() > 0.93


def test_page_text_follows_the_host_template(spark):
    # Made-up pages whose article element has no telling name.
    page = ("<html><head><title>t</title><script>if (a<b) '</div>'</script></head><body><div class='top menu'>Home</div>"
            "<div id=c7><h1>Title {0}</h1><p>One &lt;b&gt; <i>i</i>s<br>two {0}<p>Three &amp; more</div>"
            "<div class=comments>nice</div><footer>about</footer></body>")
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(6)] + [(6, None, None), (7, "", ""), (8, "x", "plain")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts == {i: f"Title {i}\n\nOne <b> is two {i}\n\nThree & more" for i in range(6)} | {6: "", 7: "", 8: "plain"}


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert jaccard_join.similar_components(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    assert sentence_spans.remove_repeated_passages(empty).count() == 0
    assert pii.replace_personal_data(empty, "key").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_main_text(pages).count() == 0


def test_headline_and_short_sections_stay(spark):
    # Made-up pages with all text in elements inside the article, or in elements side by side.
    inner = "<header><h1>Title {0}</h1></header><div class=entry><p>" + "long {0} " * 30 + "</div><section>End {0}</section>"
    pages = [f"<body><div>Home</div><article id=post-{{0}}>{inner}</article></body>", f"<body><div>{inner}</div></body>"]
    rows = [(i, f"http://{i % 2}.example/", pages[i % 2].format(i)) for i in range(6)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text.split("\n\n") for r in got.collect()} == {
        i: [f"Title {i}", " ".join([f"long {i}"] * 30), f"End {i}"] for i in range(6)}


def test_template_text_inside_the_article_goes(spark):
    # Made-up pages; the last sentence and the line of the writer stand on all of them, the last page is there twice.
    page = ("<body><article><h1>Title {0}</h1><p>Written for the readers of the paper by Ann{0} Lee{0}<p>In the year {0} of the "
            "reign<p>In the end {0}<div>Read all of the news and all of the views of the day</div></article></body>")
    rows = [(i, "http://a.example/", page.format(min(i, 12))) for i in range(14)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text.split("\n\n") for r in got.collect()} == {
        i: [f"Title {n}", f"Ann{n} Lee{n}", f"In the year {n} of the reign", f"In the end {n}"]
        for i in range(14) for n in [min(i, 12)]}


@pytest.mark.parametrize("name", ["right-sidebar", "no-sidebar", "comments-open", "sidebar"])
def test_layout_names_hide_no_article(name):
    # Made-up page; the names around the article tell how the page is laid out.
    page = (f"<body class='{name}'><main id={name}><article class='post {name}'><div class=has-{name}>Text</div>"
            "<div class='box sidebar'>Links</div></article></main></body>")
    assert page_text.main_text(page, None) == "Text"


def test_page_digest_is_stable():
    assert hashlib.sha256(page_text.main_text("<p>a\n b</p>c", None).encode()).hexdigest() == hashlib.sha256(
        b"a b\n\nc").hexdigest()


def test_voters_overrule_wrong_annotations():
    # Made-up votes: five good voters, and a fifth of the annotations turned round.
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.2
    ballots = np.stack([np.where(rng.random(4000) < 0.9, truth, ~truth) for _ in range(5)], 1).astype(float)
    noted = np.where(rng.random(4000) < 0.8, truth, ~truth).astype(float)
    assert ((toxicity.label_model(ballots, noted) > 0.5) == truth).mean() > 0.97 > 0.85 > (noted == truth).mean()


def test_words_keep_their_marks():
    assert toxicity.signs_of("यह किताब, cafe\u0301 x_y 12") == {"यह", "किताब", "cafe\u0301", "x", "y"}
