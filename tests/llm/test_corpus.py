"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from rentalytics.llm import exact, fingerprints, html, packing, queries, secrets, simhash, suffixes, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, keep_id long, row string"
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))
# Made-up texts: nulls, empty and very long ones, copies, ties, a repeated row, and columns named like results.
ROWS = [(1, "Same Text here", "a", 0, "x"), (2, "same text HERE", None, 0, "x"), (3, None, "b", 0, None), (4, "", "b", 0, "x"),
        (5, LONG, "a", None, "x"), (6, LONG + " end", "a", 0, "x"), (7, "É same", None, 0, "x"), (8, "é same", "c", 0, "x"),
        (8, "é same", "c", 0, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_groups_ignore_ascii_case_only(docs):
    got = _by_id(exact.exact_groups(docs))
    assert {k: (r["keep_id"], r["group_size"]) for k, r in got.items()} == {
        1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 2)}
    assert got[1]["text_sha256"] == hashlib.sha256(b"same text here").hexdigest()
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6, 7, 8]


def test_golay_anchors_cover_every_close_pair():
    rng = np.random.default_rng(3)
    fp = rng.integers(0, 1 << 62, 60)
    flipped = fp.copy()
    for k in range(60):
        for bit in rng.choice(62, 2, replace=False):
            flipped[k] ^= 1 << int(bit)
    patterns = [simhash._Patterns(e) for e in range(3)]
    home = simhash.anchors(fp, patterns[:1])[0][1]
    assert len(home) == 60
    visited = {(r, a) for row, at in simhash.anchors(flipped, patterns) for r, a in zip(row.tolist(), at.tolist())}
    assert all((k, int(a)) in visited for k, a in enumerate(home))


def test_simhash_links_over_a_chain(spark, docs):
    chain = spark.createDataFrame([(0,), (3,), (15,), (63,), (-1,)], "fp long")
    pairs = {tuple(sorted(r)) for r in simhash.close_pairs(chain, 2).collect()}
    assert pairs == {(0, 3), (3, 15), (15, 63)}
    got = _by_id(simhash.simhash_groups(docs))
    assert got[1]["component_id"] == got[2]["component_id"] == 1
    assert got[3]["fingerprint"] == "0" * 16 and got[4]["component_id"] == 3
    kept = sorted(r["doc_id"] for r in simhash.drop_near_copies(docs).collect())
    assert kept == sorted({r["component_id"] for r in got.values()})


def test_unlike_texts_with_one_id_or_none_are_no_near_copies(spark):
    # Made-up rows: id 1 stands for two texts, one of which is repeated; two rows have no id, one of them a copy.
    first, second, third = ("one two three four five six", "red green blue black white grey", "up down left right in out")
    rows = [(1, first), (1, second), (1, second), (2, first), (None, third), (None, first), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_copies(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, first), (1, second), (None, third), (3, None)} and len(kept) == 4
    assert simhash.drop_near_copies(docs.limit(0)).columns == docs.columns


def test_packing_places_every_position_once(docs):
    got = packing.pack_documents(docs, lengths=(64, 256, 1024)).collect()
    for s in {r["sequence_id"] for r in got}:
        own = sorted((r["offset"], r["length"], r["capacity"]) for r in got if r["sequence_id"] == s)
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        used = sum(n for _, n, _ in own)
        assert own[0][2] == min(c for c in (64, 256, 1024) if c >= used)
    assert sum(r["length"] for r in got if r["doc_id"] == 5) == 3001


def test_secrets_follow_constants():
    # Made-up credentials.
    text = 'key = "Zx81kQpL0a9Tt"\ndb_password = key\ncolor = "blue"\ntoken: short\npasswd=abc'
    assert [text[a:b] for a, _, b in secrets.find_secrets(text)] == ["Zx81kQpL0a9Tt"]
    assert secrets.find_secrets("API-KEY token='aB3.x-9' AKIA" + "A1" * 8) == [(8, 0, 22), (24, 1, 44)]


@pytest.mark.parametrize("line", [
    'db_pwd: str = "{}"', 'db_pwd: Optional[str] = "{}"', 'const dbPwd: string = "{}"', "let dbPwd: string | null = '{}';",
    'var dbPwd string = "{}"', 'var dbPwd vault.Text = "{}"', '\tdbPwd string = "{}"', 'const DB_PWD: &\'static str = "{}";',
    'char db_pwd[] = "{}";', 'Dim dbPwd As String = "{}"', 'if ready: db_pwd = "{}"', 'key: str = "{}"\ndb_pwd: str = key',
    "db_pwd: {}="])
def test_secrets_in_typed_declarations(line):
    # A made-up credential.
    text = line.format("Zx81kQpL0a9Tt")
    found = [text[a:b].rstrip("=") for a, _, b in secrets.find_secrets(text)]
    assert found == ["Zx81kQpL0a9Tt"]
    assert not secrets.find_secrets(text.replace("db_pwd", "colour").replace("dbPwd", "colour").replace("DB_PWD", "colour"))


def test_secrets_hold_brackets_and_spaces():
    # Made-up credentials.
    for value in ("kT9(vQ2m!x7Lp", "a[8Zr{q0P-w", "<9fKq2!mZx", "copper lantern orbit velvet", "${USER}:kT9vQ2mx7Lp"):
        text = f'passphrase = "{value}"'
        assert [text[a:b] for a, _, b in secrets.find_secrets(text)] == [value]
    for value in ('"${DB_PWD}"', '"{{ vault.db_pwd }}"', '"<your passphrase>"', '"[REDACTED]"', '"{db_pwd}"', '"change me"',
                  'os.getenv("DB_PWD_NAME")'):
        assert not secrets.find_secrets(f"passphrase = {value}"), value


def test_plain_secret_patterns_match_their_definition():
    # Made-up text from pieces of names, values and separators.
    rng = np.random.default_rng(8)
    pieces = ["password", "PassWd", "secret", "Token", "api_key", "apikey", "=", ":", " ", '"', "'", "aB3", "x9", "AKIA", "Q7" * 9,
              "0f" * 13, "-", "/", "\n", "é"]
    for _ in range(300):
        text = "".join(rng.choice(pieces, 40))
        want = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
            if len(m.group(2)) >= 6]
        want += [(kind, m.start(), m.end()) for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24))
                 for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
        assert {(secrets.KINDS[k], a, b) for a, k, b in secrets.find_secrets(text) if k < 3} == set(want)


@pytest.mark.parametrize("text", ["a=Zx81kQpL\n" + "a=a+a\n" * 20_000, "a=b+" * 30_000, 'a="xY9"+a\n' * 20_000])
def test_secrets_in_endless_sums(text):
    # A made-up credential that every line makes longer; following all of them must not take longer and longer.
    found = secrets.find_secrets(text + "\ndb_pwd=a\n")
    assert len(found) == {"Z": 1, "b": 0, '"': 20_001}[text[2]]


def test_main_text_leaves_furniture_out():
    page = ("<title>t</title><header><a href=/>Home</a></header><div class='cookie notice'>We use cookies on this site</div>"
            "<article><h1>A &amp; B</h1><p>One <b>tw</b>o\n three<div class=ad>Buy now</div><p>Four<section id=comments>"
            "<p>Nice post, thanks a lot for it</section></article><footer>&copy; all rights reserved</footer><p cl")
    assert html.main_text(page) == "A & B One two three Four"
    assert html.main_text(None) == html.main_text("") == ""


@pytest.mark.parametrize("page", [
    "<form><main>{}</main></form>", "<body><form action=/><div>{}</div></form>", "<svg class=logo />{}",
    "{}<div class=commentlist><p>Nice post, thanks a lot for all of it</div>", "{}<div id=disqus_thread><p>I do not agree</div>",
    "{}<form><p>Leave your address here and we write to you</form>"])
def test_main_text_of_odd_pages(page):
    assert html.main_text(page.format("<article><h1>Title</h1><p>Some words that go on</article>")) == "Title Some words that go on"


def test_main_text_without_an_article_element():
    # Here only words and links tell text from menus.
    page = ("<div><a href=/>Home</a></div><div><a href=/a>News</a></div><div><h1>A title</h1><p>" + "word " * 40 + "</div><div>"
            + "more " * 30 + "</div><div><a href=/b>Imprint</a></div>")
    assert html.main_text(page) == ("A title " + "word " * 40 + "more " * 30).strip()


@pytest.mark.parametrize("names", ["site has-sidebar", "elementor-widget", "post comments-open", "page widget"])
def test_main_text_survives_wrappers_with_furniture_names(names):
    page = (f"<div class='{names}'><div class='cookie-banner'>We use cookies on this site</div><article><h1>Title</h1>"
            "<p>Some words that go on</article><div id=comments-area><article>Nice post</article></div></div>")
    assert html.main_text(page) == "Title Some words that go on"


def test_main_text_keeps_short_blocks_beside_links():
    menu = "<nav><a href=/>Home</a></nav>"
    text = "<h1>A title</h1><p>" + "word " * 40 + "<h2>See also</h2><p><a href=/a>First other page</a><p>That is all."
    kept = "A title " + "word " * 40 + "See also First other page That is all."
    assert html.main_text(f"{menu}<article>{text}</article><footer><a href=/b>Imprint</a></footer>") == kept
    assert html.main_text(f"{menu}<div><h1>A title</h1><p>{'word ' * 40}</div>") == ("A title " + "word " * 40).strip()
    assert html.main_text(f"<p><a href=/>Home</a><p>{'word ' * 30}<p><a href=/b>Imprint</a>") == ("word " * 30).strip()


def test_new_words_reach_the_tokenizer_in_short_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.TextEncoder(f.read())
    text, encode, given = " ".join(f"word{k}, {k}." for k in range(3000)), encoder._encode, []
    want = encode([text])
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or encode(texts))
    assert encoder([text]) == want
    assert max(len(t.split()) for t in given) <= 50


def test_tokens_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    odd = docs.union(spark.createDataFrame([(9, "a  b \n c ", "a", 0, ""), (10, " lead", "a", 0, ""),
                                            (11, "a<|endoftext|>b and more", "a", 0, "")], SCHEMA))
    tokens.write_tokens(odd, f"{scratch}/tokens", model, end_id=2)
    want, tokenizer = {}, Tokenizer.from_str(model)
    for r in odd.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want[r["doc_id"]] = len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
    got = tokens.token_index(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted(r["doc_id"] for r in odd.collect())
    assert all((r["n_tokens"], r["ids_crc32"]) == want[r["doc_id"]] for r in got)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(len(got))]


def test_fingerprints_estimate_shared_shingles(docs):
    got = _by_id(fingerprints.edit_check(docs, group_rows=3))
    assert got[5]["near_next"] > 0.95 and got[1]["near_next"] < 0.2
    assert len(got[1]["fingerprint"]) == 256 and got[3]["fingerprint"] == "" and got[3]["near_next"] == 1.0
    edited = "É same"[:3] + "é same"[:3]
    assert got[7]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_repeated_passages_have_exact_ends(spark):
    shared = " ".join(f"p{i}" for i in range(51))
    rows = [(i, " ".join(f"d{i}x{k}" for k in range(20 + i)) + f" {shared} " + " ".join(f"e{i}x{k}" for k in range(30)))
            for i in range(4)]
    rows += [(9, " ".join(shared.split()[:49]) + " other"), (10, None)]
    got = suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 20 + i, 71 + i, 51) for i in range(4)]


def test_repeated_passages_start_before_common_words(spark):
    # Made-up texts: 45 common words everywhere, after 5 words that only two documents share, or 3 shared by two others.
    common = " ".join(f"c{i}" for i in range(45))
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        lead = {20: "a b c d e", 150: "a b c d e", 60: "f g h", 90: "f g h"}.get(i, f"n{i}")
        rows.append((i, f"s{i} {lead} {common} " + " ".join(f"{x}x{i}" for x in rng.integers(0, 10**6, 20))))
    places: dict[str, set] = {}
    for i, t in rows:
        words = t.split()
        for k in range(len(words) - 49):
            places.setdefault(" ".join(words[k:k + 50]), set()).add((i, k, k + 50, 50))
    want = sorted(p for found in places.values() if len(found) > 1 for p in found)
    got = suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert want == [(20, 1, 51, 50), (150, 1, 51, 50)] == sorted(map(tuple, got))


def test_toxicity_finds_unseen_spellings():
    # Made-up training texts: one rude stem among random words.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdeghilmnorst"), 6)) for _ in range(300)]
    texts = [" ".join([*rng.choice(words, 40), *(["zonkhead", "zonkheads"] if k % 4 == 0 else [])]) for k in range(400)]
    gains = toxicity._WordGains(toxicity.train(texts, [int(k % 4 == 0) for k in range(400)]))
    assert gains["zonkheadz"] > 10 * max(abs(gains[w]) for w in words[:50])


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    caught, wrong = (np.mean([r["predicted"] for r in rows if r["toxic"] == v]) for v in (1, 0))
    assert caught > 0.85 and wrong < 0.03
