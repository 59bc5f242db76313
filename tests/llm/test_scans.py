import hashlib
import time

import pytest

from helixlake.llm import page_text, secrets

#: All credentials below are made up for the test.
ACCESS = "AKIA" + "Q7" * 8


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("password=hunter22", ["assign:0:17"]),
        ("password=short", []),
        ('"API_KEY" : "abc/def+1"', ["assign:1:22"]),
        ("tokentoken: abcdef", ["assign:5:18"]),
        (f"id {ACCESS}.", [f"access:3:{3 + len(ACCESS)}"]),
        ("AKIA" + "A" * 15, []),
        ("x" + "0123456789abcdef" * 2 + "g", ["hex:1:33"]),
        ("0123456789abcdef0123456", []),
        ("é🙂 secret: aaaaaa", ["assign:3:17"]),
        ("secret=" + "ab" * 12, ["assign:0:31", "hex:7:31"]),
        ("to\u212aen=abcdefgh", []),
        ("", []),
    ],
)
def test_literal_shapes(text, spans):
    assert [f"{k}:{a}:{b}" for a, b, k in secrets.scan(text) if k != "literal"] == spans


def test_constants_reach_sensitive_names():
    text = 'seed = "q9Zx7Lm2Vt4"\nsize = 10\nconfig.db_pwd = seed\n'
    start = text.index("q9Zx7Lm2Vt4")
    assert secrets.scan(text) == [(start, start + 11, "literal")]
    assert secrets.scan('colour = "q9Zx7Lm2Vt4"') == []
    assert secrets.scan("private_key_path: documentation") == []


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ('db_password = "Tr0ub4dor!9xKq$7"', "Tr0ub4dor!9xKq$7"),
        ("DB_PASSWORD=Tr0ub4dor!9xKq$7\n", "Tr0ub4dor!9xKq$7"),
        ('link = "Server=a;Password=Tr0ub4dor!9xKq$7;Port=1"', "Tr0ub4dor!9xKq$7"),
        ('password = "hunter!!"', "hunter!!"),
    ],
)
def test_passwords_with_punctuation_are_found_whole(text, secret):
    start = text.index(secret)
    shape, literal = secrets.scan(text)
    assert shape[2] == "assign" and shape[1] < literal[1]
    assert literal == (start, start + len(secret), "literal")


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ('auth = "' + "q9Zx7Lm2Vt4" * 100 + '"', "q9Zx7Lm2Vt4" * 100),
        ("db_pwd=" + "q9Zx7Lm2Vt4" * 100, "q9Zx7Lm2Vt4" * 100),
        ('db_pwd = "q9Z\\"x7Lm2Vt4"', 'q9Z\\"x7Lm2Vt4'),
        ("credential" + " " * 20 + "=" + " " * 20 + "'q9Zx7Lm2Vt4'", "q9Zx7Lm2Vt4"),
        ("SEED=q9Zx7Lm2Vt4\nDB_PWD=${SEED}\n", "q9Zx7Lm2Vt4"),
        ('SEED=q9Zx7Lm2Vt4\nDB_PWD="$SEED"\n', "q9Zx7Lm2Vt4"),
        ("pwd_" + "n" * 100 + " = 'q9Zx7Lm2Vt4'", "q9Zx7Lm2Vt4"),
        (
            r'"private_key": "-----BEGIN PRIVATE KEY-----\nMIIEvQ1BADANBg\n-----END PRIVATE KEY-----\n"',
            r"-----BEGIN PRIVATE KEY-----\nMIIEvQ1BADANBg\n-----END PRIVATE KEY-----\n",
        ),
    ],
)
def test_assigned_literals_of_any_length_and_layout(text, secret):
    start = text.index(secret)
    assert secrets.scan(text) == [(start, start + len(secret), "literal")]


def test_scan_of_odd_rows(spark):
    rows = [(1, "password=hunter22 " * 3000, 1), (2, None, 2), (2, None, 2), (None, "token = zzzzzz", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert found[1].n_assign == 3000
    assert found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].spans == "assign:0:14"
    assert found[None].base_sha256 == hashlib.sha256(b"assign:0:14").hexdigest()
    assert secrets.find_secrets(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>one<p>two", "one\n\ntwo"),
        ("<div>a</div><div> b  c </div>", "a\nb c"),
        ("<ul><li>x<li>y</ul><ol><li>first<li>second</ol>", "- x\n- y\n\n1. first\n2. second"),
        ("a<script>hidden()</script><style>p{}</style><!-- note --> b", "a b"),
        ("<p style='display: none'>no</p><p hidden>no</p><p>yes</p>", "yes"),
        ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>", "name       n\nlong name  1"),
        ("<pre>  a\n    b</pre>", "  a\n    b"),
        ("x<br>y", "x\ny"),
        ("<head><title>t</title><body>shown", "shown"),
        ("<head><title>t</title>\n<meta charset=utf-8>plain text", "plain text"),
        ("<head><title>t</title><a href=x>link</a> <span>more</span>", "link more"),
        ("<html><head lang=en><title>t</title><app-root><p>one</p></app-root>", "one"),
        ("<head><noscript><p>no</p></noscript><x-note>yes</x-note><title>t</title>", "yes"),
        ("let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold", "let x=2 hold"),
        ("<math><semantics><mi>x</mi><annotation>\\x</annotation></semantics></math>", "x"),
        ("<svg><title>no</title><defs><text>no</text></defs><path d=''/><text>a</text><text>b</text></svg>", "a\nb"),
        ("<svg><defs/><desc/><g><text>a</text></g></svg><p>after", "a\n\nafter"),
        ("<svg><defs><path><p>after", "after"),
        ("<svg/>x<svg><foreignObject><div>in<br/>side</div></foreignObject></svg>", "x\nin\nside"),
        ("<b>bo</b>ld <i>word", "bold word"),
        ("<div>unclosed <span>text", "unclosed text"),
        ("<ol start=5><li>a<li value=9>b<li hidden>no<li>c</ol>", "5. a\n9. b\n10. c"),
        ("<ol reversed><li>a<li>b</ol><ol start=x><li value=>c</ol>", "2. a\n1. b\n\n1. c"),
        ("<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>", "wide  z\na  b  c"),
        ("<table><tr><td rowspan=2>tall<td>x<tr><td>y<tr><td>low<td>z</table>", "tall  x\n      y\nlow   z"),
        ("<table><tr><td colspan=2>very wide<td>z<tr><td>a<td>b<td>c</table>", "very wide  z\na  b       c"),
        ("<table><tr><td colspan=99999999 rowspan=0>all<tr><td>more</table>", "all\n     more"),
        ("<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>long<td>d</table><tr><td>e<td>f</table>", "a  b     c\n   long  d\ne  f"),
    ],
)
def test_visible_text(html, text):
    assert page_text.visible_text(html) == text


def test_tables_inside_many_others_stay_aligned():
    inner = "<table><tr><td>name<td>n<tr><td>x<td>1</table>"
    assert page_text.visible_text("<table><tr><td>" * 40 + inner) == "name  n\nx     1"


def test_time_grows_with_the_page_and_not_with_its_depth():
    began = time.process_time()
    for part in ("<div>", "<p><button><div>", "<div></b>", "<table><tr><td>"):
        assert page_text.visible_text(part * 50_000 + "deep").strip() == "deep"
    assert time.process_time() - began < 20


def test_deeply_nested_and_long_pages():
    assert page_text.visible_text("<div>" * 5000 + "deep") == "deep"
    assert page_text.visible_text("<table><tr><td>" * 300 + "cell").strip() == "cell"
    assert len(page_text.visible_text("<p>word</p>" * 50_000).split()) == 50_000


def test_pages_keep_their_rows(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    found = page_text.extract_pages(spark, small).collect()
    assert len(found) == pages.count()
    assert all(r.n_chars == len(r.text) and "<script" not in r.text for r in found)
    odd = spark.createDataFrame([(1, None, None, 1), (1, None, None, 1)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in page_text.extract(odd).collect()] == [(1, None, "", 0)] * 2


def test_typed_joined_and_enclosed_literals():
    """Credentials made up for the test; each stands between the marks, which are taken out of the text first."""
    cases = [
        'db_password: str = "«hunter2hunter2X9»"', 'private_key: str = "«Zx81kd02Lq77»"', 'const apiSecret: string = "«Zx81kd02Lq77»";',
        'pwd: Optional[str] = \'«Zx81kd02Lq77»\'', "<password>«Zx81kd02Lq77»</password>", '<ns:authKey id="1"> «Zx81kd02Lq77»\n</ns:authKey>',
        'client_secret = "«Zx81" + "kd02Lq77»"', "pwd = '«Zx81' 'kd02Lq77»'", 'auth_token = "«Zx81" . "kd02" . "Lq77»"',
    ]
    for case in cases:
        start, end = case.index("«"), case.index("»") - 1
        found = secrets.scan(case.replace("«", "").replace("»", ""))
        assert any((a, b) == (start, end) for a, b, kind in found if kind == "literal") or any(
            a <= start and b == end for a, b, _ in found
        ), case
    for clean in ('name: str = "Zx81kd02Lq77"', "<title>Zx81kd02Lq77</title>", 'label = "Zx81" + "kd02Lq77"', "a < b and c </ d"):
        assert secrets.scan(clean) == [], clean
    assert len(secrets.scan("<a " * 100_000 + "x" * 100_000)) == 0
