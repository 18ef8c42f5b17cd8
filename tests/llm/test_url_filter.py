import random

from cohortlift.llm.url_filter import Rule, judged_urls, train_url_model, url_parts

# Invented hosts.
GOOD = ["garden", "museum", "library", "river", "school", "bakery"]
BAD = ["casino", "pills", "bets", "jackpot"]


def urls(rng, count):
    out = []
    for _ in range(count):
        bad = rng.random() < 0.3
        host = f"{rng.choice(['www', 'm', 'blog'])}.{rng.choice(['big', 'my', 'the', 'best', 'new'])}{rng.choice('-x')}{rng.choice(BAD if bad else GOOD)}{rng.randint(1, 99)}.example.org"
        out.append((f"https://{host}/{rng.choice(['en', 'de'])}/{rng.randint(1, 9999)}.html", bad))
    return out


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    model = train_url_model(spark.createDataFrame(urls(rng, 400), "url string, blocked boolean"))
    asked = urls(rng, 1000)
    got = judged_urls(spark.createDataFrame(asked, "url string, bad boolean"), model).collect()
    assert sum((r.verdict == "block") == r.bad for r in got) >= 980


def test_longest_rule_wins_and_odd_urls(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/a/", "block"), Rule("x.example.org", "/a/", "allow")]
    model = train_url_model(spark.createDataFrame([], "url string, blocked boolean"))
    cases = {
        "http://Y.Example.ORG/a/b?q": ("y.example.org", "/a/b", "example.org/a/", "block"),
        "http://x.example.org/a/#f": ("x.example.org", "/a/", "x.example.org/a/", "allow"),
        "http://badexample.org/a/": ("badexample.org", "/a/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "example.org/a/": ("", "", None, "allow"),
        "http://a.net/x?u=http://example.org/a/": ("a.net", "/x", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, model, rules).collect()}
    assert got == cases
    assert judged_urls(pages.limit(0), model, rules).count() == 0
    assert len(url_parts("url")) == 2
