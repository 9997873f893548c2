"""Corpus operators against plain Python on small rows. All texts, urls and credentials
here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from datatrail.llm import (exact_dedup, html_dom, html_text, language, lm_score, mixing, near_dedup, packing,
                           quality, secrets, url_filter)
from datatrail.llm.queries import document_mix, page_url_verdicts, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns take names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, row int, id int, digest string, n int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def rows(texts, spark):
    return spark.createDataFrame([(i, t, "en", "s", 1, 2, "x", 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, short, repeated and very long texts, a null and a repeated id."""
    long = " ".join(prose(1, 60_000))
    return rows([(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, long), (7, long + " "), (8, "a  b"),
                 (9, "a\tb"), (None, "a b"), (10, "twice"), (10, "twice"), (11, "é ü 中文 !?")], spark)


def each_operator(docs):
    """The result of every operator that reads documents."""
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    return {
        "exact": exact_dedup.exact_duplicates(docs), "near": near_dedup.near_duplicates(docs),
        "pack": packing.pack_documents(docs, tokenizer_file()).where("piece = 0"),
        "mix": mixing.mix_documents(docs, levels, {"lang": {"en": 1.0}}, mixing.word_count(F.col("text"))),
        "quality": quality.judge_quality(docs, None), "language": language.identify_language(docs, None),
        "score": lm_score.score_texts(docs, F.col("doc_id") == 4), "secrets": secrets.secret_report(secrets.find_secrets(docs)),
    }


def test_odd_rows_all_come_back(odd):
    for name, result in each_operator(odd).items():
        assert result.count() == 13, name


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, result in each_operator(docs).items():
        assert result.count() == 0, name
    assert quality.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert language.train_language_model(docs) is None


def test_exact_duplicates(odd):
    found = exact_dedup.exact_duplicates(odd).collect()
    groups = {}
    for r in odd.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    assert sum(r.kept for r in found) == len(groups)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in ids if i is not None), len(ids))
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(groups)


@pytest.mark.parametrize("block", [512, 2])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", block)
    rng, texts = random.Random(5), {}
    for base in range(12):
        words = prose(base, rng.choice([6, 40, 120]))
        for copy in range(6):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            texts[len(texts)] = " ".join(changed)
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    for r in near_dedup.near_duplicates(rows(texts.items(), spark)).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), part[r.doc_id], part[r.doc_id] == r.doc_id)


def test_links_between_parts_join_what_is_similar_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 2)
    # Sets 0-19 overlap with the next one by 9 of 11; 20 and 21 are like no other.
    sets = {i: list(range(i, i + 10)) for i in range(20)} | {20: list(range(100, 110)), 21: list(range(200, 210))}
    part = {i: 0 if i < 5 else i for i in sets}
    loose = spark.createDataFrame([(i, 10, part[i], 0, 0) for i in sets],
                                  "id long, size long, part long, main long, centre long")
    shingles = spark.createDataFrame(list(sets.items()), "id long, shingles array<bigint>")
    links = near_dedup._links_between_parts(loose, shingles, 75).collect()
    reached = {0}
    for _ in sets:
        reached |= {n for r in links if {r.src, r.dst} & reached for n in r}
    assert reached == {0, *range(5, 20)}
    assert all(abs(r.src - r.dst) == 1 or {r.src, r.dst} == {0, 5} for r in links)


def test_pieces_are_the_tokenizer_s_and_fill_sequences_without_gaps(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd.where("doc_id is not null and doc_id <> 10")
    packed = packing.pack_documents(docs, tokenizer_file(), rows_per_task=5).collect()
    texts, ends = {r.doc_id: r.text or "" for r in docs.collect()}, Counter()
    for r in packed:
        ids = np.array(plain.encode(texts[r.doc_id], add_special_tokens=False).ids + [0], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_mix_reaches_its_targets_and_repeats_at_most_max_epochs(spark):
    docs = spark.createDataFrame([(i, "w " * 9, "en" if i % 10 else "de", f"s{i % 3}") for i in range(3000)],
                                 "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix_documents(docs, levels, {"lang": {"en": 0.7, "de": 0.3}}, mixing.word_count(F.col("text")))
    used = {r.lang: r.used for r in mixed.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies")).alias("used")).collect()}
    assert abs(used["de"] / sum(used.values()) - 0.3) < 0.01 and abs(sum(used.values()) / 27000 - 1) < 0.01
    short = mixing.mix_documents(docs, levels, {"lang": {"en": 0.1, "de": 0.9}}, mixing.word_count(F.col("text")), max_epochs=2)
    assert {r.copies for r in short.where("lang = 'de'").collect()} == {2}


def test_a_large_source_leaves_room_for_the_others(spark, tmp_path):
    docs = spark.createDataFrame([(i, "w " * 9, "en", f"s{i % 30 if i % 30 < 4 else 0}") for i in range(3000)],
                                 "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    used = {r.source: r.used for r in document_mix(spark, str(tmp_path)).groupBy("source")
            .agg(F.sum(F.col("tokens") * F.col("copies")).alias("used")).collect()}
    # s1 to s3 hold a thirtieth each, s0 the rest.
    assert all(abs(used[s] / 27000 - 1 / (3 + 27**0.5)) < 0.01 for s in ("s1", "s2", "s3")) and abs(sum(used.values()) / 27000 - 1) < 0.01


def test_counted_properties(spark):
    text = "A b #c\n\nA b #c\n" + " ".join(map(str, range(9))) + "\n" + " ".join(map(str, range(9)))
    verdict = quality.judge_quality(rows([(1, text), (2, "é|")], spark), None).orderBy("row.doc_id").collect()
    assert tuple(verdict[0].verdict)[:6] == (24, 26, 2, 2, 18, True)
    assert tuple(verdict[1].verdict)[:6] == (1, 2, 1, 0, 0, True)


def test_quality_and_language_hold_out(sf_mid, spark):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels.where("doc_id % 2 = 0"))
    judged = (quality.judge_quality(docs, model).where("not verdict.base_failed")
              .join(labels.where("doc_id % 2 = 1"), F.col("row.doc_id") == F.col("doc_id"))
              .select("quality", "verdict.kept").collect())
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.97
    model = language.train_language_model(docs.where("doc_id % 2 = 0"))
    told = language.identify_language(docs.where("doc_id % 2 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97


def test_a_rare_language_is_learned_beside_many_copies(spark):
    texts = [("en", "the same old text")] * 3000 + [("en", " ".join(prose(i, 9))) for i in range(3000)] + [("el", "λόγος και άνθρωπος")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, lang string, text string")
    model = language.train_language_model(docs, sample_rows=100)
    told = dict(language.identify_language(docs.where("doc_id >= 5900"), model).select("doc_id", "lang_pred").collect())
    assert model.languages == ["el", "en"] and told.pop(6000) == "el" and set(told.values()) == {"en"}


def test_few_bad_labels_among_many_still_train_a_model(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 30)) if i % 300 else "#$ %% || zzz " * 9) for i in range(9000)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 300 > 0).cast("int").alias("quality"))
    model = quality.train_quality_model(docs, labels, sample_rows=300)
    judged = quality.judge_quality(docs, model).where("row.doc_id % 30 = 0").collect()
    assert all((r.verdict.quality > 0.5) == (r.row.doc_id % 300 > 0) for r in judged)


def test_probabilities_of_the_unit_model_sum_to_one():
    rng = np.random.default_rng(0)
    model = lm_score.new_model(np.append(lm_score.END, np.arange(1, 30)), np.arange(30, 0, -1.0), np.ones(lm_score.CLASSES))
    model.rows += rng.normal(0, 0.3, model.rows.shape).astype(np.float32)
    units = np.arange(model.contexts)
    for before, last in rng.integers(0, 30, (5, 2)):
        p = 10.0 ** lm_score.unit_log10(model, np.full(len(units), before), np.full(len(units), last), units)
        assert abs(p.sum() - 1) < 1e-4


def test_likely_word_pairs_score_above_unlikely_ones(spark):
    rng = random.Random(4)
    texts = [" ".join(f"a{k}ing b{k}ing" for k in rng.choices(range(100), k=20)) for _ in range(3000)]
    right = [" ".join(f"a{k}ing b{k}ing" for k in range(i, i + 20)) for i in range(50)]
    wrong = [" ".join(f"a{k}ing b{k + 7}ing" for k in range(i, i + 20)) for i in range(50)]
    docs = rows(enumerate(texts + right + wrong), spark)
    score = {r.doc_id: r.score for r in lm_score.score_texts(docs, F.col("doc_id") >= 3000).collect()}
    assert np.mean([score[i] for i in range(3000, 3050)]) > np.mean([score[i] for i in range(3050, 3100)]) + 10


def test_training_goes_as_often_over_few_texts_as_over_many(spark, monkeypatch):
    rounds, train = [], lm_score.train_model
    monkeypatch.setattr(lm_score, "train_model", lambda *args: rounds.append(args[2]) or train(*args))
    lm_score.score_texts(rows([(1, "a b c")], spark), F.lit(False))
    assert rounds == [1]


def test_base_score_counts_words_and_ends(spark):
    docs = rows([(1, "A b a"), (2, "b c"), (3, "a z")], spark)
    got = {r.doc_id: r for r in lm_score.score_texts(docs, F.col("doc_id") == 3, common_words=1).collect()}
    n, seen = 7, {"a": 2, "b": 2, "c": 1, "end": 2}
    expected = sum(np.log10((seen.get(w, 0) + 0.5) / (n + 0.5 * 5)) for w in ("a", "z", "end"))
    assert (got[3].n_tokens, got[3].n_known, got[3].train_tokens) == (3, 2, n) and abs(got[3].base_score - expected) < 1e-9


def test_secret_spans_and_owners(spark):
    key = "AKIA" + "Z9" * 10
    found = secrets.secret_report(secrets.find_secrets(spark.createDataFrame(
        [(1, f"é token: abc, PASSWORD='hunter22' {key}", "x"), (2, "secret=token=abcdef " + "0f" * 12, "y"), (3, None, None),
         (4, "see Xk29fjA0sKq82mZp01Lw", "y"), *((i, "see Copied0123456789Sample", f"o{i}") for i in range(5, 9))],
        "doc_id long, text string, source string")))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans == {1: f"assign:14:32,access:34:{34 + len(key)}", 2: "assign:0:19,hex:20:44", 3: "",
                     4: "key:4:24", 5: "", 6: "", 7: "", 8: ""}


def test_cascade_is_exact_and_the_longest_rule_wins(spark):
    keys = spark.range(4000).select(F.concat(F.lit("h"), "id").alias("key"), (F.col("id") % 5 == 0).alias("listed"))
    near_dedup.checkpoint_dir(spark)
    levels = url_filter.build_cascade(keys)
    assert len(levels) > 1 and keys.where(url_filter.in_cascade(F.col("key"), levels) != F.col("listed")).count() == 0
    urls = ["http://A.Bad.com/x?y", "http://good.com", "https://w.bad.com/fr/1#z", None, "no url", "http://notbad.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.com",)], "host string")
    rules = [("allow", "com", "/fr/"), ("block", "com", "/f")]
    for most in (10, 0):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed, most_listed=most).collect()}
        assert got == {0: ("a.bad.com", "/x", None, "block"), 1: ("good.com", "", None, "allow"), 3: ("", "", None, "allow"),
                       2: ("w.bad.com", "/fr/1", "com/fr/", "allow"), 4: ("", "", None, "allow"), 5: ("notbad.com", "/", None, "allow")}


def test_a_key_in_many_repositories_of_one_owner_is_an_example(spark):
    docs = spark.createDataFrame([*((i, "see Copied0123456789Sample", "hot") for i in range(40)), (40, "see Single0123456789Secret", "hot")],
                                 "doc_id long, text string, source string")
    assert {r.doc_id for r in secrets.secret_report(secrets.find_secrets(docs)).where("n_live > 0").collect()} == {40}


def test_unwanted_hosts_are_found_among_all_pages(spark, tmp_path):
    bad = ["www.lucky-casino7.test", "poker-night.test", "m.BestCasino.test", "xxx.films.test", *(f"ads{i}.shop.test" for i in range(40))]
    good = ["heads.test", "specialist.test", "anti-spam.test", "adult-education.test", "news.bet", "alphabet.test", "sussex.test"]
    hosts = spark.createDataFrame([(i, f"https://{h}/a") for i, h in enumerate(bad + good)], "page_id long, url string")
    hosts.write.parquet(f"{tmp_path}/pages.parquet")
    blocked = {r.page_id for r in page_url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()}
    assert blocked == set(range(len(bad)))


@pytest.mark.parametrize("page, texts", [
    ('<p>One.</p><svg class="i"/><p>Two.</p><p>Three.</p>', ["One.", "Two.", "Three."]),
    ("<p>One.</p><button>Two<p>Three.</p>", ["One.", "Two", "Three."]),
    ("<p>One.</p><button-group>Two.</button-group><p>Three.</p>", ["One.", "Two.", "Three."]),
    ("<p>One.</p><svg><title>x</title><svg>y</svg>z</svg><select><option>v</select><p>Two.</p>", ["One.", "Two."]),
    ("<p>One.</p><script>'</style>'</SCRIPT ><p>Two.</p><style>p", ["One.", "Two."])])
def test_hidden_elements_end_at_their_own_closing_tag(page, texts):
    assert [text for _, text, _ in html_dom.read_page(page)[1]] == texts


def test_article_text(spark):
    page = ('<nav><a href="#">Home</a></nav><article><h1>A &amp; B</h1><p>First\n paragraph <b>of</b> the story, long enough to read.<p>Second.'
            '<script>"</p>"</script></article><section class="comments"><p>Nice story, thank you very much.</p></section><footer>&copy; x</foo')
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    texts = html_text.extract_text(pages, html_text.train_page_model(pages)).select("row.page_id", "text").collect()
    assert dict(texts) == {1: "A & B\nFirst paragraph of the story, long enough to read.\nSecond.", 2: "", 3: ""}
