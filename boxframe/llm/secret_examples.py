"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings from the real corpus exist.

All values are randomly generated from rules. None is, or ever was, a real credential.
"""

import random
import string
import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxframe.llm.secret_features import ISSUER_PREFIXES

CREDENTIAL_NAMES = """access_token api_key apiKey auth auth_token client_secret credentials db_password passwd password
    private_key secret secret_key token""".split()
IDENTIFIER_NAMES = """build_id cache_key_hash checksum commit digest etag fingerprint integrity md5 public_key
    request_id revision sha1 sha256 trace_id uuid""".split()
PLACEHOLDERS = """${API_TOKEN} ******** 0000000000000000 <your-token-here> changeme dummy-password EXAMPLEKEY1234567890
    os.environ[ REDACTED replace_me settings.SECRET_KEY xxxxxxxxxxxxxxxxxxxx YOUR_API_KEY {{password}}""".split()
ASSIGNMENT_TEMPLATES = ('{} = "|"', "{} = '|'", "{}=|", "{}: |", '"{}": "|",')
SETTINGS_PATHS = (
    ".env",
    "config/prod.yaml",
    "deploy/secrets.tfvars",
    "app/settings.py",
)
BENIGN_PATHS = (
    "README.md",
    "docs/setup.md",
    "package-lock.json",
    "tests/fixtures/reply.json",
)
OTHER_PATHS = ("", "crawl", "forum", "src/client.py", "web/index.html")

_HEX = string.digits + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE36 = string.digits + string.ascii_lowercase
_BASE62 = string.digits + string.ascii_letters


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Collection[str], count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``before``, ``value``, ``after``, ``path`` and ``is_secret``; half are secrets."""
    generator = _ExampleGenerator(sorted(dictionary), seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding(bool(i % 2)) for i in range(count)])
    )


class _ExampleGenerator:
    """Generate labelled examples from (template, value) pairs, where "|" in the template marks the value's position."""

    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def finding(self, is_secret: bool) -> dict:
        template, value = self._secret() if is_secret else self._false_alarm()
        before, after = template.split("|")
        before = self._prose() + self._pick(" ", "\n") + before
        after = after + self._pick(" ", "\n") + self._prose()
        if self._random.random() < 0.1:
            before = before.upper()
            value = value.upper()
            after = after.upper()
        upweighted_paths = SETTINGS_PATHS if is_secret else BENIGN_PATHS
        path = self._pick(
            *OTHER_PATHS * 4, *SETTINGS_PATHS, *BENIGN_PATHS, *upweighted_paths
        )
        return {
            "before": before,
            "value": value,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str]:
        prefixed_token = self._pick(*ISSUER_PREFIXES) + self._draw(
            self._pick(_BASE62, _BASE32), 16, self._pick(20, 48)
        )
        password = self._draw(
            self._pick(_HEX, _BASE36, _BASE62, _BASE62 + "!#%&*"), 8, 20
        )
        pem_block = f"-----BEGIN PRIVATE KEY-----\n{self._draw(_BASE62 + '+/', 64, 1600)}\n-----END PRIVATE KEY-----"
        return self._pick(
            *[(self._assigned(CREDENTIAL_NAMES), self._random_string())] * 5,
            *[(self._assigned(CREDENTIAL_NAMES), password)] * 2,
            (self._assigned(CREDENTIAL_NAMES), prefixed_token),
            ("Authorization: Bearer |", self._random_string()),
            (self._database_address(), password),
            *[("|", prefixed_token)] * 3,
            ("|", pem_block),
        )

    def _false_alarm(self) -> tuple[str, str]:
        words = self._random.choices(self._words, k=self._random.randint(1, 5))
        name = self._pick(
            "_".join(words),
            "-".join(words),
            "/".join(words),
            "".join(map(str.title, words)),
        )
        return self._pick(
            *[(self._assigned(IDENTIFIER_NAMES), self._random_string())] * 2,
            (self._pick(*IDENTIFIER_NAMES) + " |", self._random_string()),
            (
                self._pick("|", self._assigned(IDENTIFIER_NAMES)),
                str(uuid.UUID(int=self._random.getrandbits(128))),
            ),
            ("|", self._draw(self._pick(_HEX, string.digits), 20, 64)),
            ("|", name + self._draw(string.digits, 1, 4)),
            ("|", self._pick(*ISSUER_PREFIXES) + self._pick(name, "X" * 16, "0" * 32)),
            (self._assigned(CREDENTIAL_NAMES), name),
            (self._assigned(CREDENTIAL_NAMES), self._pick(*PLACEHOLDERS)),
            (self._database_address(), self._pick("password", *PLACEHOLDERS)),
        )

    def _assigned(self, names: list[str]) -> str:
        name = self._pick(*names)
        return self._pick(*ASSIGNMENT_TEMPLATES).format(
            self._pick(name, name, name.upper())
        )

    def _database_address(self) -> str:
        return f"postgres://{self._random.choice(self._words)}:|@db.invalid/main"

    def _random_string(self) -> str:
        return self._draw(self._pick(_HEX, _BASE62, _BASE62 + "+/"), 20, 64)

    def _prose(self) -> str:
        return " ".join(self._random.choices(self._words, k=4))

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _pick(self, *options):
        return self._random.choice(options)
