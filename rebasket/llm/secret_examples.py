"""Synthetic labelled findings to bootstrap training on a corpus that has no reviewed findings yet.

Every value is derived from a row number, and none is a real credential. The templates follow public credential
formats and the false positives of a broad pattern. Replace or extend them with reviewed findings once available.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    expr,
    initcap,
    inline,
    left,
    lit,
    regexp_replace,
    repeat,
    replace,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

_SECRET_NAMES = (
    "token",
    "api_key",
    "SECRET_KEY",
    "password",
    "client_secret",
    "accessToken",
    "DB_PASSWORD",
    "auth",
)
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "revision",
    "file",
    "version",
    "userId",
)
_OTHER_NAMES = ("name", "title", "Note", "class", "href", "Source", "x")
_ASSIGNMENTS = (' = "', "=", ": ", '": "', " = '", " = ")
_GENERIC_PATHS = (
    "",
    "web",
    "src/app.py",
    "notes.txt",
    "docs/setup.md",
    "tests/test_login.py",
)
_SETTINGS_PATHS = (".env", "deploy/config.yaml", "settings.py")
_CHECKSUM_PATHS = ("package-lock.json", "go.sum", "vendor/lib.min.js")


class _RandomExpressions:
    """Builds pseudorandom expressions that are deterministic in the row's ``id``. Each call uses a new seed."""

    def __init__(self, dictionary: Sequence[str]):
        self._words = split(lit(" ".join(dictionary)), " ")
        self._n_words = len(dictionary)
        self._throws = 0

    def _seed(self) -> str:
        self._throws += 1
        return f"concat(' ', id, ' {self._throws}')"

    def number(self, low: int, high: int) -> Column:
        return expr(f"int(pmod(xxhash64({self._seed()}), {high - low + 1})) + {low}")

    def one_of(self, options: Sequence[str | Column]) -> Column:
        return elt(self.number(1, len(options)), *map(lit, options))

    def characters(self, alphabet: str, length: Column | int) -> Column:
        chars_sql = f"array_join(transform(sequence(1, 4), n -> base64(unhex(sha2(n || {self._seed()}, 384)))), '')"
        return left(regexp_replace(expr(chars_sql), f"[^{alphabet}]", ""), lit(length))

    def hexadecimal(self, length: Column | int) -> Column:
        return left(expr(f"sha2({self._seed()}, 512)"), lit(length))

    def words(self, low: int, high: int, separator: Column | str) -> Column:
        indices = expr(
            f"transform(sequence(1, {high}), n -> int(pmod(xxhash64({self._seed()}, n), {self._n_words})))"
        )
        sampled = transform(
            F.slice(indices, 1, self.number(low, high)), lambda idx: self._words[idx]
        )
        return replace(array_join(sampled, " "), lit(" "), lit(separator))


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int = 8000
) -> DataFrame:
    """Generate ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``, with context from ``dictionary``."""
    rng = _RandomExpressions(dictionary)
    alphanumeric = "A-Za-z0-9"

    def random_assignment(names: Sequence[str]) -> Column:
        return concat(rng.one_of(names), rng.one_of(_ASSIGNMENTS))

    def add_prefix(prefixes: Sequence[str], body: Column) -> Column:
        return concat(rng.one_of(prefixes), body)

    def random_string(alphabets: Sequence[str], length: Column | int) -> Column:
        return rng.one_of([rng.characters(alphabet, length) for alphabet in alphabets])

    digest = rng.hexadecimal(rng.one_of(("24", "32", "40", "64")).cast("int"))
    opaque_token = random_string(
        (alphanumeric, "A-Za-z0-9+/", "a-z0-9"), rng.number(16, 64)
    )
    uuid = concat_ws("-", *map(rng.hexadecimal, (8, 4, 4, 4, 12)))
    password = concat(
        initcap(rng.words(1, 2, "")),
        rng.one_of("!#%_-"),
        rng.characters(alphanumeric, 6),
    )
    aws_key = add_prefix(("AKIA", "ASIA"), random_string(("A-Z0-9", "A-Z2-7"), 16))
    prefixes = ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "npm_", "hf_")
    api_token = add_prefix(prefixes, rng.characters(alphanumeric, rng.number(20, 48)))
    jwt = add_prefix(
        ("eyJ",),
        concat_ws(".", *(rng.characters(alphanumeric, n) for n in (33, 70, 43))),
    )
    pem_body = repeat(
        concat(rng.characters("A-Za-z0-9+/", 64), lit("\n")), rng.number(1, 12)
    )
    pem_key = concat(
        lit("-----BEGIN PRIVATE KEY-----\n"), pem_body, lit("-----END PRIVATE KEY-----")
    )
    phrase = rng.words(2, 6, rng.one_of(("", "", "", "_", "-", "/", ".")))
    class_name = translate(initcap(rng.words(3, 5, " ")), " ", "")
    identifier = rng.one_of((phrase, upper(phrase), initcap(phrase), class_name))
    placeholder = rng.one_of(
        (
            repeat(rng.one_of("xX0"), rng.number(16, 40)),
            "your_key_goes_here",
            "EXAMPLEEXAMPLE12",
        )
    )
    env_var = add_prefix("$", upper(rng.words(2, 3, "_")))

    secret_context = rng.one_of(
        (
            *[random_assignment(_SECRET_NAMES)] * 3,
            "Authorization: Bearer ",
            "the password is ",
        )
    )
    harmless_context = rng.one_of(
        (
            random_assignment(_HARMLESS_NAMES),
            concat(rng.one_of(_HARMLESS_NAMES), lit(" ")),
        )
    )
    neutral_context = rng.one_of(("", "", random_assignment(_OTHER_NAMES)))
    any_context = rng.one_of(
        (neutral_context, neutral_context, secret_context, harmless_context)
    )
    url_context = concat(
        rng.one_of(("postgres://", "https://", "amqp://")),
        rng.words(1, 1, ""),
        lit(":"),
    )
    generic_path = rng.one_of(_GENERIC_PATHS)
    settings_path = rng.one_of(_GENERIC_PATHS + _SETTINGS_PATHS)
    templates = (
        (aws_key, any_context, "", settings_path, 1),
        (
            rng.one_of((api_token, api_token, jwt, pem_key)),
            any_context,
            "",
            settings_path,
            1,
        ),
        (digest, secret_context, '"', settings_path, 1),
        (
            rng.one_of((opaque_token, opaque_token, uuid)),
            secret_context,
            '"',
            settings_path,
            1,
        ),
        (password, secret_context, "", settings_path, 1),
        (
            rng.one_of((password, opaque_token)),
            url_context,
            "@db.example.com/",
            settings_path,
            1,
        ),
        (identifier, any_context, "", settings_path, 0),
        (identifier, neutral_context, "", generic_path, 0),
        (
            concat(identifier, rng.one_of(("", "_", "-v")), rng.number(0, 2030)),
            neutral_context,
            "",
            generic_path,
            0,
        ),
        (
            rng.characters("0-9", rng.number(8, 20)),
            rng.one_of((neutral_context, harmless_context)),
            "",
            generic_path,
            0,
        ),
        (
            rng.one_of((digest, uuid)),
            rng.one_of((neutral_context, harmless_context)),
            '"',
            generic_path,
            0,
        ),
        (
            opaque_token,
            harmless_context,
            '"',
            rng.one_of(_GENERIC_PATHS + _CHECKSUM_PATHS),
            0,
        ),
        (
            rng.one_of((add_prefix(("", "AKIA", *prefixes), placeholder), env_var)),
            any_context,
            "",
            settings_path,
            0,
        ),
        (
            rng.one_of(("password", "changeme", "xxxxxxxx")),
            url_context,
            "@localhost/",
            generic_path,
            0,
        ),
    )
    fields = ("candidate", "lead", "trail", "path", "is_secret")
    findings = (
        struct(*(lit(value).alias(name) for name, value in zip(fields, template)))
        for template in templates
    )
    selected = coalesce(
        *(
            when(col("id") % len(templates) == idx, finding)
            for idx, finding in enumerate(findings)
        )
    )
    return (
        spark.range(0, n_rows, numPartitions=4)
        .select("id", inline(array(selected)))
        .select(
            "candidate",
            concat_ws(" ", rng.words(0, 4, " "), "lead").alias("before"),
            concat_ws(" ", "trail", rng.words(0, 4, " ")).alias("after"),
            "path",
            "is_secret",
        )
    )
