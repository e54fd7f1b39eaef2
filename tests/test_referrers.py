from pyspark.sql import functions as F

from resolog.operators.hosts import split_hosts
from resolog.operators.resolutions import classify_referrer_column, resolve_referrers
from resolog.sources.suffixes import suffix_set

RULES = [
    "// test rules",
    "",
    "com",
    "org",
    "uk",
    "co.uk",
    "au",
    "edu.au",
    "s3.amazonaws.com",
    "*.ck",
    "!www.ck",
]


def _suffixes(spark):
    return suffix_set(spark.createDataFrame([(r,) for r in RULES], "value string"))


def test_suffix_set_closure(spark):
    got = {(r.suffix, r.labels) for r in _suffixes(spark).collect()}
    assert got == {
        ("com", 1),
        ("org", 1),
        ("uk", 1),
        ("co.uk", 2),
        ("au", 1),
        ("edu.au", 2),
        ("s3.amazonaws.com", 3),
        ("amazonaws.com", 2),
        ("*.ck", 2),
        ("ck", 1),
    }


def test_suffix_rules_are_verbatim(spark):
    rules = spark.createDataFrame([("  // indented",), ("   ",), ("co.kx ",), ("!city.kx",)], "value string")
    got = {r.suffix for r in suffix_set(rules).collect()}
    assert got == {"  // indented", "   ", "co.kx ", "kx "}


CASES = {
    "http://www.google.com/search?q=x": ("www", "google", "com"),
    "https://A.B.Example.CO.UK:8443/": ("a.b", "example", "co.uk"),
    "http://user:pw@example.org/": ("", "example", "org"),
    "http://example.com/a b": ("", "example", "com"),
    "http://my_host.example.com/": ("my_host", "example", "com"),
    "http://www.google.com./": ("www", "google", "com"),
    "http://x.amazonaws.com/": ("", "x", "amazonaws.com"),
    "http://d.s3.amazonaws.com/": ("", "d", "s3.amazonaws.com"),
    "http://shop.co.ck/": ("shop", "co", "ck"),
    "": ("", "no-reffer", ""),
    "   ": ("", "no-reffer", ""),
    "\t": ("", "no-reffer", ""),
    "file:///C:/a.pdf": ("", "local-file", ""),
    "http://192.0.2.1/": ("", "ip-address", ""),
    "http://[2001:db8::1]/": ("", "ip-address", ""),
    "http://[2001:db8::1]:8080/x": ("", "ip-address", ""),
    "-": ("", "malformed", ""),
    "www.google.com/x": ("", "malformed", ""),
    "android-app://com.example.app": ("", "malformed", ""),
    "javascript:x": ("", "malformed", ""),
    "http://example.com:abc/": ("", "malformed", ""),
    "http://co.uk/": ("", "malformed", ""),
    "http://com/": ("", "malformed", ""),
    "mailto:a@example.com": ("", "malformed", ""),
    "http:///path": ("", "malformed", ""),
    "http://intranet.corp/": ("intranet", "corp", ""),
    "http://localhost/": ("", "localhost", ""),
    "http://http://example.com/": ("", "http", ""),
    "HTTPS://Example.com": ("", "example", "com"),
    " http://example.org ": ("", "example", "org"),
    "ftp://a@b@files.example.com:21/x": ("files", "example", "com"),
    "http://example.com?q=1": ("", "example", "com"),
    "http://example.com#frag": ("", "example", "com"),
}


def test_referrer_split(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "referrer string")
    out = resolve_referrers(df.withColumn("k", F.col("referrer")), _suffixes(spark)).collect()
    got = {r.k: (r.subdomain, r.domain_name, r.suffix) for r in out}
    assert got == CASES


def test_domain_keys(spark):
    df = spark.createDataFrame([("http://www.google.co.uk/",), ("",), ("http://intranet.corp/",)], "referrer string")
    out = resolve_referrers(df.withColumn("k", F.col("referrer")), _suffixes(spark)).collect()
    got = {r.k: (r.domain, r.full_domain) for r in out}
    assert got == {
        "http://www.google.co.uk/": ("google.co.uk", "www.google.co.uk"),
        "": ("no-reffer.", "no-reffer."),
        "http://intranet.corp/": ("corp.", "intranet.corp."),
    }


def test_classes_and_hosts(spark):
    df = spark.createDataFrame([("http://WWW.X.com./",), ("file:x",), ("FILE://host/x",)], "referrer string")
    got = {r.referrer: (r._cls, r._host) for r in classify_referrer_column(df).collect()}
    assert got == {
        "http://WWW.X.com./": ("host", "www.x.com."),
        "file:x": ("local-file", None),
        "FILE://host/x": ("host", "host"),
    }


def test_split_hosts_operator(spark):
    hosts = spark.createDataFrame([("co.uk",), ("a.b.x.co.uk",), ("e.amazonaws.com",)], "host string")
    got = {r.host: (r.subdomain, r.domain_name, r.suffix) for r in split_hosts(hosts, _suffixes(spark)).collect()}
    assert got == {
        "co.uk": ("", "malformed", ""),
        "a.b.x.co.uk": ("a.b", "x", "co.uk"),
        "e.amazonaws.com": ("", "e", "amazonaws.com"),
    }
