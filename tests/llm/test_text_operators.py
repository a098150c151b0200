"""The text operators against plain versions on small documents made up for the tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from math import log10

import pytest
from tokenizers import Tokenizer

from regmart.llm import (decontamination, language_model, main_text, mixing, quality_rules, secrets, sharding, simhash,
                         token_counts, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, slot string, record string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdlmnrst") for _ in range(rng.randint(1, 4))) for _ in range(n))


BASE = [prose(i, 80 + 9 * i) for i in range(60)]
# Texts with nothing in them, repeats, near copies, a very long one and odd characters.
TEXTS = BASE + [None, "", " \n\t ", BASE[0], BASE[0], BASE[1] + " tail", "um", prose(99, 9000), "ſecret é 漢字  x", "line a\nline a\n\nline a"]
ROWS = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "é"][i % 4], 0, "clash", "clash") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[5], ROWS[5], (None, BASE[3], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def n_words(text):
    return len((text or "").encode().split())


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header>
      <ul class="menu"><li><a href=/x>x</a></ul><div id=main><h1>Head &amp; line</h1><p>First,  part of
      the text, long enough.<p>Second <b>bold</b>&eacute; one.</div><div class="sidebar"><p>Side, text, here.</p></div>
      <form><p>Your, name, please</p></form><div id="comments"><p>I agree, fully, with this.</p></div>
      <div class="cookie-notice">We use cookies.</div><script>if (a < b) "</div>"</script><footer>&copy; us</footer></body>"""
    assert main_text.main_text(page) == "Head & line\nFirst, part of the text, long enough.\nSecond boldé one."
    assert main_text.main_text("") == "" and main_text.main_text("<p>a<br>b</div></p></b>") == "a b"
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_keeps_blocks_beside_the_best():
    paragraphs = "".join(f"<p>Part {i}, with words, and more of them.</p>" for i in range(20))
    page = f"""<body><h4>Top</h4><div><h3>Title</h3>Bare <a href=/a>li</a>nes of text<div>{paragraphs}</div>
      <blockquote>Quoted</blockquote><pre>code</pre><section><h5>Short</h5><p>One.</p></section>
      <ul><li><a href=/x>More</a><li><a href=/y>pages</a></ul></div></body>"""
    lines = main_text.main_text(page).split("\n")
    assert lines[:3] == ["Top", "Title", "Bare lines of text"] and lines[23:] == ["Quoted", "code", "Short", "One."]


ARTICLE = "".join(f"<p>Part {i}, with words, and more of them.</p>" for i in range(9))
LINES = [f"Part {i}, with words, and more of them." for i in range(9)]


@pytest.mark.parametrize("page", [
    "<body class=x><div class='page has-sidebar'>{}</div><div class=sidebar><p>Side, text.</p></div>",
    "<article><div class='no-comments'>{}</div><div id=comments><p>I agree, fully.</p></div></article>",
    "<form action=/ id=aspnet><div>{}</div><div class=newsletter><p>Your mail, please.</p></div></form>",
    "<div class='widget'><main>{}</main></div><form><p>Name, please.</p></form>",
    "<div>{}</div><div class='comments'>" + "<p>Yes, I do, too.</p>" * 6 + "</div>",
])
def test_main_text_keeps_articles_in_misnamed_wrappers(page):
    assert main_text.main_text(page.format(ARTICLE)).split("\n") == LINES


@pytest.mark.parametrize("page", ["<div>" * 100_000, "<a " * 100_000, "<p><b>" * 50_000, "<nav>" + "<li>" * 100_000, "<! " * 100_000,
                                  "<div class='x>" * 50_000, "<ul><li>x" * 50_000 + "</b>" * 50_000])
def test_main_text_takes_linear_time(page):
    begin = time.process_time()
    main_text.main_text(page + "text")
    assert time.process_time() - begin < 10


def test_quality_signals_and_cutoffs():
    text = "a b c x\na b c\n\na b c x"
    assert quality_rules.text_signals(text)[:5] == (11, 11, 0, 1, 11)
    assert quality_rules.repeated_words(b"a b a b a".split()) == 5  # overlapping windows
    assert quality_rules.binomial_cdf(1, 3, 0.5) == pytest.approx(0.5)
    good, bad = Counter({0: 2000, 3: 1}), Counter({2: 5, 40: 90})
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.001) in range(4, 41)
    assert quality_rules.choose_cutoff(Counter({0: 50}), bad, 0.01, 0.001) is None  # too few to prove anything


def test_quality_keeps_good_documents(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (10_000, 0)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    good = [t for _, t, *_ in ROWS if n_words(t) >= quality_rules.MIN_WORDS]
    assert Counter(r["text"] for r in kept.collect()) == Counter(good)
    assert quality_rules.keep_good_documents(nothing, labels).count() == 0


def test_shards_and_rebalancing(spark, docs, nothing, tmp_path):
    placed = sharding.shard_documents(docs, f"{tmp_path}/map", 4).collect()
    assert len(placed) == len(ROWS)
    loads, places = Counter(), {}
    for r in placed:
        loads[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r["size"] for r in placed)
    assert max(loads.values()) - min(loads.values()) <= largest
    totals = sharding.slot_totals(sharding.slotted_records(docs))
    first = sharding.load_slot_map(spark, f"{tmp_path}/map")
    edited = {r["virtual_slot"]: r["shard"] for r in sharding.rebalanced_slot_map(first, totals, 5).collect()}
    before = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    assert edited.keys() == before.keys() and set(edited.values()) == set(range(5))
    assert sum(edited[s] != before[s] for s in before) < len(before) / 2
    assert sharding.shard_documents(nothing, f"{tmp_path}/none").count() == 0


def test_source_targets_and_quotas():
    # 450 words by weights 5, 2, 1: the first stops at 200; the other 250 are shared 2 to 1.
    assert mixing.source_targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    targets = mixing.source_targets([10, 1000, 1000])
    assert targets[0] == 20 and sum(targets) == pytest.approx(1.5 * 2010)
    quotas = mixing.shard_quotas([5.0, 3.0, 1.0], shards=3, blocks_per_shard=9)
    assert quotas == [[5, 5, 5], [3, 3, 3], [1, 1, 1]]


def test_small_sources_meet_their_targets():
    # Beside two very large sources, one is smaller than a block of the mix.
    sizes = [4_000_000_000, 1_000_000_000, 20_000, 0, 3]
    targets = mixing.source_targets(sizes)
    for size, target, ends in zip(sizes, targets, mixing.shard_ends(sizes, targets)):
        assert ends == sorted(ends) and len(ends) == mixing.OUTPUT_SHARDS
        assert abs(ends[-1] - target) <= 0.01 * target + 1 and ends[-1] <= 2 * size


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(ROWS)
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 0.01 * target + 2 for (_, target), n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mix_documents(nothing).count() == 0


def plain_components(pairs):
    group = {i: i for i, _ in pairs}
    for _ in pairs:
        for i, a in pairs:
            for j, b in pairs:
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_simhash_groups(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).where("doc_id is not null").collect()
    pairs = sorted({(i, simhash.fingerprint(t or "")) for i, t, *_ in ROWS if i is not None})
    assert {(r["doc_id"], r["fingerprint"] & (1 << 64) - 1) for r in rows} == set(pairs)
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(pairs)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(plain_components(pairs).values()))
    assert simhash.without_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("count", [10, 10 ** 7, 10 ** 11])
def test_near_fingerprints_share_a_part(count):
    masks, _ = simhash.bit_parts(count, 3)
    rng = random.Random(count)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(a & m == b & m for m in (mask & (1 << 64) - 1 for mask in masks))


def test_tree_search():
    rng = random.Random(3)
    values = [rng.getrandbits(9) for _ in range(200)]
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    assert set(tree.within(77, 2)) == {v for v in values if (v ^ 77).bit_count() <= 2}


def test_contained_items(spark, docs, nothing):
    long_text = TEXTS[67].split()
    items = [(1, " ".join(long_text[4000:4040])), (2, BASE[7][:300].upper()), (3, prose(1234, 40)), (4, None), (5, "um!"),
             (6, " ".join(long_text[4000:4040])), (7, " ".join(BASE[9].split()[:33] + prose(5, 7).split())),
             (8, " ".join(BASE[9].split()[:20] + prose(5, 20).split()))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs, table).where("doc_id is not null").collect()

    def shingles(text):
        w = (text or "").lower().replace("!", "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    parts = {(i, t): shingles(t) for i, t, *_ in ROWS if i is not None}
    expected = {(d, i) for i, item in items for (d, _), s in parts.items()
                if shingles(item) and len(shingles(item) & s) >= 0.8 * len(shingles(item))}
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and (67, 1) in expected
    clean = decontamination.without_contamination(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(i is None or i not in {d for d, _ in expected} for i, *_ in ROWS)
    assert decontamination.contained_items(nothing, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_secret_spans(docs, nothing):
    # Made-up credentials.
    text = 'x api_key: "abcd1234" token=short SECRET = zzzz.yyyy1 AKIA0123456789AB AKIA12 ' + "0123456789abcdef" * 2
    spans = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.base_spans(text)]
    assert spans == [("assign", 'api_key: "abcd1234'), ("assign", "SECRET = zzzz.yyyy1"), ("access", "AKIA0123456789AB"),
                     ("hex", "0123456789abcdef" * 2)]
    assert secrets.base_spans("ſecret=12345678") == []
    rng = random.Random(1)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(24)).translate(secrets.SHAPE) for _ in range(400)]
    names = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20)).translate(secrets.SHAPE) for _ in range(400)]
    find = secrets.span_finder((secrets.infer_automaton(keys), secrets.infer_automaton(names)))
    assert [k for _, k, _ in find("see 0f3a9c81d2e47b6059aa13 and averylongordinaryword")[1]] == [3]
    assert secrets.scan_secrets(docs).count() == len(ROWS) and secrets.scan_secrets(nothing).count() == 0


def test_large_ids_beside_null_ids(spark, tokenizer_json):
    ids = [2 ** 53 + 1, None, -2 ** 63, 2 ** 63 - 1]
    table = spark.createDataFrame([(i, "some words here") for i in ids], "doc_id long, text string").coalesce(1)
    for found in (secrets.scan_secrets(table), language_model.score_texts(table, tokenizer_json)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def test_embedded_files_are_not_collected():
    image = "iVBORw0KGgo" * 100_000  # made up, as a page might embed it
    runs = secrets.labelled_runs(f"token={image} key {image} ordinary-looking-words", True)
    assert [(secret, len(shape)) for secret, _, shape in runs] == [(False, 22)]
    assert secrets.span_finder(None)(f"token={image}")[0] == [(0, 0, 6 + len(image))]


def test_rare_credentials_are_learned(spark, monkeypatch):
    # Made-up credentials, in one of a hundred documents.
    rng = random.Random(2)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    texts = [(i, f"{prose(i, 40)} {'-'.join(prose(i, 9).split())}") for i in range(2000)]
    texts = [(i, f"{t} token={key()}" if i % 100 == 0 else t) for i, t in texts] + [(2000, f"see {key()} here")]
    monkeypatch.setattr(secrets, "SAMPLE_DOCUMENTS", 20)
    monkeypatch.setattr(secrets, "MARGIN", 6.0)
    found = secrets.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id = 2000").first()
    assert found["spans"] == "learned:4:28"


def test_short_credentials_are_learned(spark):
    # Made-up passwords; the last follows a word that no fixed pattern knows.
    rng = random.Random(4)
    password = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ") + rng.choice("23456789") for _ in range(6))
    texts = [(i, f"{prose(i, 40)} password: {password()}") for i in range(400)] + [(400, f"pwd: {password()} internationally")]
    found = secrets.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id = 400").first()
    assert found["spans"] == "learned:5:17"


def test_token_counts(spark, docs, nothing, tokenizer_json):
    odd = ["a<|endoftext|> b", "  <|endoftext|>", "".join(map(chr, range(1, 0x2fff))), "''s don't 'S\n\n x   y\x1c\x85  z"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    lengths = token_counts.PreTokenLengths(tokenizer_json, {})
    for text in odd:
        assert lengths.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    counted = token_counts.count_tokens(docs, tokenizer_json).where("doc_id is not null").collect()
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in ROWS}
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == {i: n for i, n in expected.items() if i is not None}
    assert token_counts.count_tokens(nothing, tokenizer_json).count() == 0


def test_toxicity_learns_pairs(spark, docs, nothing):
    # Made-up words: "grumf" is toxic only beside "zorbs".
    rng = random.Random(5)
    texts = []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append((i, f"{prose(i, 12)} {'grumf' * a} {'zorbs' * b}", int(a and b)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    rows = toxicity.score_documents(table.drop("toxic"), table.drop("text")).collect()
    truth = {i: toxic for i, _, toxic in texts}
    held = [r for r in rows if r["held_out"]]
    assert len(held) > 200 and sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    scored = toxicity.score_documents(docs, table.drop("text")).collect()
    assert len(scored) == len(ROWS) and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.score_documents(nothing, table.limit(0).drop("text")).count() == 0


def test_toxicity_learns_rarer_words_beside_copies(spark):
    # Made-up insults, each in few texts, among many copies of one long clean text.
    rng, long_text = random.Random(6), prose(77, 4000)
    insults = [f"{a}{b}x" for a in ("grumf", "zorb", "quilp", "vosk") for b in ("ak", "ep", "iz", "ov", "uj")]
    texts = [(i, long_text, 0) for i in range(400)]
    texts += [(i, f"{prose(i, 12)} {rng.choice(insults) if i % 2 else ''}", i % 2) for i in range(400, 1200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    rows = toxicity.score_documents(table.drop("toxic"), table.drop("text")).where("held_out").collect()
    assert sum(r["predicted"] == texts[r["doc_id"]][2] for r in rows) >= 0.97 * len(rows)


def test_language_model(docs, nothing, tokenizer_json):
    rows = language_model.score_texts(docs, tokenizer_json).collect()
    assert len(rows) == len(ROWS)
    held = {r["doc_id"] for r in rows if r["held_out"]}
    counts, ends = Counter(), 0
    for i, text, *_ in ROWS:
        if i not in held:
            counts.update((text or "").encode().lower().split())
            ends += 1
    total = sum(counts.values()) + ends
    texts = {i: (t or "").encode().lower().split() for i, t, *_ in ROWS}
    for r in rows:
        if r["doc_id"] is not None:
            own = [counts[w] for w in texts[r["doc_id"]]] + [ends]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(c > 0 for c in own), total)
            assert r["base_score"] == pytest.approx(sum(log10((c + 1) / (total + len(counts) + 2)) for c in own))
        assert r["score"] < 0
    assert language_model.score_texts(nothing, tokenizer_json).count() == 0


def test_words_are_counted_before_they_are_exchanged(docs, nothing):
    counts = language_model.word_counts(docs)
    expected = Counter(word.decode() for _, text, *_ in ROWS for word in (text or "").encode().lower().split())
    assert {r["word"]: r["n"] for r in counts.collect()} == expected
    assert "Generate" not in counts._jdf.queryExecution().toString()  # no row for every occurrence
    assert language_model.word_counts(nothing).count() == 0


def test_language_model_counts_every_word(docs, tokenizer_json, monkeypatch):
    whole = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, tokenizer_json).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 60)
    looked_up = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, tokenizer_json).collect()}
    assert looked_up == pytest.approx(whole)
