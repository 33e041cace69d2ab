"""Operators on vectors, pages and shards, with odd rows and against brute force."""

import collections
import itertools

import numpy as np

from deskpulse.llm import neighbours, pages, resharding


def test_neighbours_leave_out_odd_vectors_and_find_the_rest(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)).astype("f4"))]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 8), (403, [float("nan")] * 8), (404, [None] * 8), (405, [1.0]), (0, rows[0][1]), (None, [9.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = neighbours.usable(vectors).where("vec_id % 100 = 0")
    found = neighbours.nearest(vectors, queries).collect()
    usable = dict(rows[:401])
    hits = 0
    for query in (0, 100, 200, 300, 400):
        distance = {i: float(np.linalg.norm(np.array(v) - usable[query])) for i, v in usable.items() if i != query}
        wanted = sorted(distance, key=lambda i: (distance[i], i))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[0] for g in got] == list(range(1, 11)) and all(abs(distance[v] - s) < 1e-9 for _, v, s in got)
        hits += len(set(wanted) & {v for _, v, _ in got})
    assert hits >= 45
    assert neighbours.nearest(vectors.limit(0), queries).count() == 0


def test_flow_moves_the_fewest_bytes():
    sizes = {"a": 9, "b": 5, "c": 1, "d": 1}
    moves = resharding.transfers(sizes, 4)
    assert sum(end - first for _, first, end, shard, _ in moves if shard != "abcd".index(_name(moves, first, end, shard))) == 6
    for name, size in sizes.items():
        parts = sorted((first, end) for old, first, end, _, _ in moves if old == name)
        assert parts[0][0] == 0 and parts[-1][1] == size and all(a[1] == b[0] for a, b in itertools.pairwise(parts))
    assert resharding.cheapest_flow([2, 2], [2, 2], [[1, 5], [0, 1]]) == {(0, 0): 2, (1, 1): 2}


def _name(moves, first, end, shard):
    return next(old for old, *rest in moves if rest[:3] == [first, end, shard])


def test_shards_are_even_and_complete(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "ü" * (i % 40), "one" if i % 3 else "two", -1) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard string, slot int")
    found = resharding.reshard(docs, str(tmp_path / "shards"), 6).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(900)) and found[0].asDict().keys() >= {"size", "shard", "slot"}
    for shard in range(6):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 6) < 200
    assert resharding.reshard(docs.limit(0), str(tmp_path / "none"), 6).count() == 0


def test_articles_lose_the_template_and_keep_their_text(spark):
    page = ('<html><body><header>Top</header><nav>Menu</nav><div>Welcome to the site</div><div><p>Text {0} &lt;b&gt; of&nbsp;<i>page</i><br>{0}<p>second {0}'
            '<div class="comments">No</div></div><form>Mail</form></body>')
    rows = [(i, f"https://x.example/{i}", page.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "no url", ""), (22, "https://y.example/", "<main><article>A<script>'</article>'</script><p>B</main>"), (22, "https://y.example/", "a < b")]
    found = [(r["page_id"], r["text"]) for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(found) == sorted([(i, f"Text {i} <b> of page {i}\nsecond {i}") for i in range(12)] + [(20, ""), (21, ""), (22, "A\nB"), (22, "a < b")])


def texts(spark, sources):
    rows = [(i, f"https://x.example/{i}", source) for i, source in enumerate(sources)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_copied_articles_keep_their_text(spark):
    wrapped = '<div>Part {0}</div><article><h2>Title {0}</h2><div class="entry-content"><p>Copied text.</p></div></article>'
    plain = "<nav>Menu {0}</nav><div><p>Copied page.</p><p>More of it.</p></div>"
    found = texts(spark, [wrapped.format(i) for i in range(6)] + [plain.format(i) for i in range(6)])
    assert found == [f"Title {i}\nCopied text." for i in range(6)] + ["Copied page.\nMore of it."] * 6


def test_template_of_a_large_host_is_found(spark):
    sources = [f"<div>Seldom notice</div><div><p>Text {i}</p></div>" for i in range(6)] + [f"<article><p>Text {i}</p><div>Members only</div></article>" for i in range(6)]
    found = texts(spark, sources + [f"<p>Other {i}</p>" for i in range(200)])
    assert found[:12] == [f"Text {i}" for i in range(6)] * 2


def test_names_that_only_mention_an_aside_do_not_delete_text(spark):
    found = texts(spark, [
        '<article class="post category-social tag-ads no-comments"><p>A</p><div class="comments-area"><article class="comment">Reply that is long</article></div></article>',
        '<div class="layout has-sidebar"><p>B</p><div class="site-footer">C</div></div>', '<article class="social"><p>D</p></article>', '<div class="widget"><p>Long text</p></div><div class="ads">Ad</div>'])
    assert found == ["A", "B", "D", "Long text"]


def test_queries_and_files_of_a_pivot_are_dealt_over_tasks(spark):
    rows = spark.range(1000).selectExpr("id query_id", "array(float(id)) embedding", "1 pivot")
    posts, asked = (x.collect() for x in neighbours.deal(rows.where("query_id < 300"), rows, 100, 200))
    pairs = collections.Counter((p["embedding"][0], a["query_id"]) for p in posts for a in asked if (p["split"], p["block"]) == (a["split"], a["block"]))
    assert len(pairs) == 300_000 and set(pairs.values()) == {1}
    assert max(collections.Counter((a["split"], a["block"]) for a in asked).values()) < 300


def test_blocks_beside_different_articles_go_and_copied_articles_stay(spark):
    parts = ('<div class="x1"><p>Buy our new pans today. They are good.</p></div>', '<div class="newsletter-signup"><p>Get mail.</p></div>', "<ul><li>Send on</li></ul>",
             '<div class="reader-comments"><p>Reply {0}.</p></div>', '<div class="adSlot">Pans</div>')
    own = ["<article><h1>Title {0}</h1><p>Own text {0}.</p><p>A shared sentence.</p>" + "".join(parts) + "</article>"]
    copied = ['<article><h1>Title {0}</h1><div><p>First copied text.</p><ul><li>Item</li></ul></div><div><p>Last copied text.</p></div></article>']
    found = texts(spark, [p.format(i) for p in own + copied for i in range(7)])
    assert found[:7] == [f"Title {i}\nOwn text {i}.\nA shared sentence." for i in range(7)]
    assert found[7:] == [f"Title {i}\nFirst copied text.\nItem\nLast copied text." for i in range(7)]
    assert texts(spark, [own[0].format(i) for i in range(4)])[0].endswith("Buy our new pans today. They are good.\nSend on")  # on too few pages


def test_template_equals_a_count_over_all_pages(spark):
    rng = np.random.default_rng(3)
    chosen = [sorted(rng.choice(12, 4, replace=False).tolist()) for _ in range(40)]
    bodies = [int(b) for b in rng.integers(0, 15, 40)]
    found = texts(spark, ["<article>" + f"<p>Text {b}.</p>" + "".join(f"<div>Block {c}</div>" for c in blocks) + "</article>" for b, blocks in zip(bodies, chosen, strict=True)])
    beside = collections.defaultdict(set)
    for body, blocks in zip(bodies, chosen, strict=True):
        for block in blocks:
            beside[block].add(body)
    template = {block for block, texts_beside in beside.items() if len(texts_beside) >= 5}
    assert 0 < len(template)
    assert found == ["\n".join([f"Text {b}."] + [f"Block {c}" for c in blocks if c not in template]) for b, blocks in zip(bodies, chosen, strict=True)]


def test_deeply_nested_pages_keep_their_text():
    depth = 20_000
    assert pages.main_text("<div>" * depth + "a" + "</i>" * depth + "</div>" * depth, set()) == "a"
    assert len(pages.recurring_parts("<div>" * depth + "a" + "<b>" * depth)) == depth
