"""Secrets in text: candidate strings, sorted by a random forest.

A pattern finds strings that could be credentials: long tokens, dots included,
passwords before a host, and whatever is assigned to a name like "password".  A
forest trained on labelled findings takes out the false ones (digests,
identifiers, hosts, placeholders, code) by the candidate's length, character transitions and dictionary words, by the
path or source of the text and by the neighbouring words.  All of it is
built-in expressions and Spark ML.

Null and empty texts have no findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN = "A-Za-z0-9+/_.~-"
_NAME = (r"(?i:passw|passphrase|passcode|(?<![a-z])passe?(?![a-z])|pwd|kennwort|contrase[nñ]a|secret(?!ar)|token|credential|"
         r"auth(?!or)|bearer|(?:api|access|private|account|client|encryption|signing)[ _.-]?key)")
_PREFIX = r"AKIA|ASIA|gh[a-z]_|github_pat_|glpat-|xox[a-z]-|sk_live_|AIza|SG\.|ya29\.|hv[sb]\.|eyJ"
#: What is assigned to a secret-like name: up to the closing quote, or else to
#: the next space or setting.  The first group is all that comes before it.
_ASSIGNED = (rf"(?<![{_RUN}])(?=[{_RUN}]++(?: (?i:key)[{_RUN}]*+)?[\"'\])]*+[ \t]*+[=:>])([{_RUN}]*?{_NAME}[{_RUN}]*+[\"'\])]*[ \t]*(?:=>|:=|=+|:|>)[ \t]*"
             r"(?:(?i:basic|bearer|token)[ \t]+)?[\"'`]?)"
             r"(?:(?<=\")(?!\")[^\n]+?(?<!\\)(?=\")|(?<=')(?!')[^\n]+?(?<!\\)(?=')|(?<=`)(?!`)[^\n]+?(?=`)|"
             r"[^\s\"'`<>]+?(?=[.,;:)\]}]*(?:[\s\"'`<>]|$)|[;&,][A-Za-z0-9_. -]+=))")
#: A password between a user's name, the second group, and a host.
_LOGIN = r"(?<![^\s\"'`<>(,;=/])([^\s/?#\"'`<>@:(,;=]*+:)[^\s/?#\"<>]+(?=@[A-Za-z0-9\[])"
#: A run of 16 or more characters, whole, with a letter and a digit or with a
#: known start.
_TOKEN = (rf"(?<![{_RUN}])(?=[{_RUN}]{{16}})(?:(?=[A-Za-z+/_.~-]*[0-9])(?=[0-9+/_.~-]*[A-Za-z])|(?={_PREFIX}))"
          rf"[{_RUN}]{{16,}}(?<!\.)={{0,2}}(?![A-Za-z0-9+/_~-])")
CANDIDATE = f"{_ASSIGNED}|{_LOGIN}|{_TOKEN}"
#: Labelled findings that a forest is trained on at most.
TRAINING_ROWS = 4000
#: Characters of text on either side that count as neighbouring words.
NEAR = 40
REPLACEMENT = "[secret]"

_OTHER_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|guid|version|revision|build|session id|trace|request"
_PLACEHOLDERS = r"x{4,}|0{6,}|\*{3,}|\.{3,}|1234|abcd|your|example|sample|change.?me|placeholder|dummy|test|fake|redacted"
#: Calls, variables and types stand where a secret would, but hold none.
_CODE = (r"^[$%]?[{(<\[]|^\$[A-Za-z_]+$|[A-Za-z_]\(|[A-Za-z_]\[|^(self|this|os|process|config|settings|env|args|request)\.|"
         r"^(none|null|nil|true|false|undefined|str|string|text|bytes|int|bool|boolean|optional|required|yes|no)\b")
_ADDRESS = r"(^|[./])(www|mail|[a-z]+[0-9]*)\.[a-z0-9-]+\.[a-z]{2,}|\.(com|org|net|io|edu|gov|de|fr|es|html?|php|pdf|png|jpe?g|py|js|txt|csv|json|zip)(/|$)"
_DICTIONARY = ("the|and|user|name|file|path|image|data|base|page|index|main|test|module|config|service|server|client|"
               "request|response|version|release|build|class|function|value|string|number|table|column|message|event|"
               "order|customer|product|report|update|create|delete|document|section|figure|chapter|example|sample|your|"
               "key|token|password|here|change|http|www|com|org|net|html|json|the|ing|tion|ment")


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def features() -> dict[str, Column]:
    """Features of a finding (candidate, before, after, path)."""
    text, size = F.col("candidate"), F.char_length("candidate")
    before, path = F.lower("before"), F.lower(F.coalesce("path", F.lit("")))

    def count(pattern: str, of: Column = text) -> Column:
        return F.regexp_count(of, F.lit(pattern)).cast("double")

    return {
        "size": size.cast("double"),
        "digits": _share(count("[0-9]"), size),
        "capitals": _share(count("[A-Z]"), size),
        "separators": _share(count("[-+/_]"), size),
        "dots": count("[.]"),
        "symbols": _share(count("[^A-Za-z0-9+/_.-]"), size),
        "spaces": count(" "),
        "plain_word": text.rlike(r"^\p{L}\p{Ll}*$").cast("double"),
        "address": F.lower(text).rlike(_ADDRESS).cast("double"),
        "code": F.lower(text).rlike(_CODE).cast("double"),
        "beyond_hex": _share(count("[g-zG-Z]"), size),
        # A change between letters and digits, or to capitals, at each step.
        "transitions": _share(count("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"), size),
        "vowel_pairs": _share(count("[aeiou][bcdfghjklmnpqrstvwxyz]", F.lower(text)), size),
        "dictionary": 1 - _share(F.char_length(F.regexp_replace(F.lower(text), _DICTIONARY, "")), size),
        "placeholder": F.lower(text).rlike(_PLACEHOLDERS).cast("double"),
        "known_prefix": text.rlike(f"^({_PREFIX})").cast("double"),
        "secret_word": before.rlike(_NAME).cast("double"),
        "other_word": before.rlike(_OTHER_WORDS).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": F.col("after").rlike("^[\"'`]").cast("double"),
        "before_host": F.col("after").startswith("@").cast("double"),
        "in_url": before.rlike(r"://[^\s/]*$").cast("double"),
        "test_path": path.rlike("test|example|sample|mock|fixture|docs?/").cast("double"),
    }


def made_up_findings(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled findings to start from, until reviewed ones exist: invented
    strings in the public formats of credentials (``secret`` true), and of
    what is often mistaken for them, in the settings where each turns up."""
    def pick(name: str, values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(len(values))).cast("int"))

    digest = F.sha2(F.concat(F.lit("made up "), F.col("id").cast("string")), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "x")
    capitals = F.upper(F.translate(F.substring(mixed, 1, 16), "018", "ABC"))
    long_hex = F.substring(digest, 1, pick("length", ["32", "40", "64", "18", "24"]).cast("int"))
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    words = F.concat(pick("a", ["user", "order", "release", "image", "thumbnail", "chapter"]), pick("b", ["_", "-", "/", ""]),
                     pick("c", ["report", "Service", "version", "document", "Customer"]), pick("d", ["_", "-", ""]),
                     F.pmod(F.xxhash64("id"), F.lit(5000)).cast("string"), pick("e", ["_final", "Page", "-update", "/index"]))
    key_name = pick("key", ["password=", "token = \"", "api_key: \"", "secret='", "access_key = ", "auth_token=", "pwd: "])
    digest_name = pick("digest", ["commit ", "sha256:", "md5 = ", "checksum: ", "etag=\"", "revision "])
    prose = pick("prose", ["and then the ", "see ", "of it, ", "found in ", "", "was "])
    number = F.pmod(F.xxhash64("id"), F.lit(5000)).cast("string")
    word = pick("word", ["river", "window", "the", "must", "Garten", "maison", "required", "stone", "is", "forgotten", "entry"])
    dotted = F.concat(pick("start", ["SG.", "ya29.", "hvs.", "eyJ", ""]), F.substring(mixed, 1, 22), F.lit("."),
                      F.substring(mixed, 23, 40), pick("end", ["", ".Qx7"]))
    password = F.concat(F.substring(mixed, 1, pick("size", ["3", "5", "7", "9"]).cast("int")), pick("sign", ["&", "!", "#", "", "$", "-"]),
                        F.substring(mixed, 20, pick("rest", ["3", "4", "6"]).cast("int")))
    phrase = F.concat(pick("f", ["hunter", "Summer", "correct horse ", "dragon", "Tr0ub", "letmein"]), pick("g", ["", "!", "_", "&"]), number)
    host = F.concat(pick("h", ["mail", "www", "cdn", "api"]), number, pick("i", [".example.com", ".river.org", ".stone.net/en/page", ".garten.de"]))
    user = F.concat(pick("u", ["john.smith", "anna_", "info-desk."]), F.lit("office"), number)
    login = F.concat(pick("scheme", ["https://", "postgres://", "ftp://", "", "login "]), pick("who", ["admin:", "bob:", "svc-app:", ":"]))
    code = pick("code", ["None", "null", "${PASSWORD}", "getToken()", "os.environ[", "string", "<password>", "self.token", "{{ key }}",
                         "$TOKEN", "true", "config.secret", "read_key(path)", "********", "changeme", "your-password"])
    kinds = [  # candidate, text before, secret, text after
        (long_hex, key_name, True), (F.substring(mixed, 1, 32), key_name, True),
        (F.concat(F.lit("AKIA"), capitals), F.concat(prose, pick("maybe", ["", "", "key: "])), True),
        (F.concat(pick("prefix", ["ghp_", "sk_live_", "glpat-"]), F.substring(mixed, 1, 36)), prose, True),
        (dotted, prose, True), (dotted, key_name, True), (password, key_name, True), (phrase, key_name, True),
        (password, login, True, "@"), (phrase, login, True, "@"),
        (long_hex, digest_name, False), (uuid, F.concat(prose, pick("id", ["", "uuid ", "request "])), False),
        (words, prose, False), (words, F.concat(pick("n", ["name=", "path: ", "file = \""])), False),
        (pick("p", ["your_api_key_1234", "xxxxxxxxxxxxxxxx1", "changeme12345678", "example-token-0000"]), key_name, False),
        (long_hex, prose, False), (host, F.concat(prose, pick("s", ["", "https://", "user@"])), False), (user, prose, False, "@"),
        (F.concat(pick("m", ["john", "anna.smith", "info"]), number), pick("to", ["mailto:", "Email:", "contact:"]), False, "@"),
        (code, key_name, False), (word, pick("colon", ["password: ", "the token: ", "Secret: ", "auth = "]), False),
        (number, pick("count", ["max_tokens=", "tokens: ", "token_count = "]), False),
    ]
    chosen = F.array(*(F.struct(c.alias("candidate"), b.alias("before"), F.lit(s).alias("secret"), F.lit("".join(a)).alias("after"))
                       for c, b, s, *a in kinds))
    after = F.when(F.col("f.after") != "", F.col("f.after")).when(F.col("f.before").rlike("[\"']$"), F.right("f.before", F.lit(1)))
    return (spark.range(rows).select("id", F.get(chosen, (F.col("id") % len(kinds)).cast("int")).alias("f"))
            .select("f.candidate", "f.before", "f.secret", F.coalesce(after, F.lit(" ")).alias("after"),
                    pick("path", ["src/app", "notes", "tests/data", "web"]).alias("path")))


def train(findings: DataFrame, seed: int = 7) -> PipelineModel:
    """A forest from labelled findings (candidate, before, after, path,
    secret); of more than TRAINING_ROWS, those with the lowest hashes."""
    rows = findings.orderBy(F.xxhash64("candidate", "before"), "candidate", "before").limit(TRAINING_ROWS)
    named = features()
    assembler = VectorAssembler(inputCols=list(named), outputCol="features")
    rows = rows.select(F.col("secret").cast("double").alias("label"), *(c.alias(n) for n, c in named.items()))
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed).fit(assembler.transform(rows))
    return PipelineModel([assembler, forest])


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(key, start, candidate, before, after, path) for every candidate."""
    def matches(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group))

    # One by one, the forms rule a text out in a third of the time.
    some = docs.where(F.col(text).rlike(_ASSIGNED) | F.col(text).rlike(_LOGIN) | F.col(text).rlike(_TOKEN)).select(
        F.col(key).alias("key"), F.col(path).cast("string").alias("path"), matches(0).alias("found"),
        F.zip_with(matches(1), matches(2), lambda a, b: F.concat(a, b)).alias("leads"),
        F.split(text, CANDIDATE).alias("between"))
    # Where a match starts: all that comes before it.
    sizes = F.zip_with("between", "found", lambda b, f: F.char_length(b) + F.coalesce(F.char_length(f), F.lit(0)))
    some = some.withColumn("sizes", sizes)

    def finding(match: Column, i: Column) -> Column:
        lead = F.get("leads", i)
        size = F.char_length(lead)
        start = F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, n: a + n) + F.char_length(F.get("between", i)) + size
        return F.struct(start.cast("long").alias("start"), F.substr(match, size + 1).alias("candidate"),
                        F.right(F.concat(F.get("between", i), lead), F.greatest(size, F.lit(NEAR))).alias("before"),
                        F.left(F.get("between", i + 1), F.lit(NEAR)).alias("after"))

    each = F.transform("found", finding)
    return some.select("key", "path", F.explode(each).alias("f")).select(F.col("key").alias(key), "f.*", "path")


def judged_findings(docs: DataFrame, model: PipelineModel | None = None, key: str = "doc_id") -> DataFrame:
    """(key, start, candidate, before, after, path, chance, secret) for every
    candidate in ``docs``; ``secret`` is the forest's decision."""
    found = candidates(docs, key)
    own = found.columns
    scored = (model or train(made_up_findings(docs.sparkSession))).transform(found.withColumns(features()))
    return scored.select(*own, vector_to_array("probability")[1].alias("chance"), (F.col("prediction") == 1).alias("secret"))


def without_secrets(docs: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``docs`` with every secret in their texts replaced, and ``n_chars``
    counted anew where that changed a text.

    Findings return to their text by a hash of id and text, so rows without an
    id, or with another row's, get their own."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.select(row.alias("row"), "text", "source")
    secrets = (judged_findings(rows, model, "row").where("secret").groupBy(F.col("row").alias("_row"))
               .agg(F.sort_array(F.collect_set(F.struct("start", "candidate")), asc=False).alias("_secrets")))
    found = secrets["_secrets"]
    # From the last to the first, so that the places before stay as they are.
    clean = F.aggregate(found, docs["text"], lambda text, f: F.overlay(
        text, F.lit(REPLACEMENT), (f["start"] + 1).cast("int"), F.char_length(f["candidate"])))
    # Then wherever else they stand alone, unless they are common words.
    again = F.array_distinct(F.transform(F.filter(found, lambda f: f["candidate"].rlike("[^\\p{L}]") & (
        F.char_length(f["candidate"]) >= 6)), lambda f: f["candidate"]))
    clean = F.aggregate(again, clean, lambda text, secret: F.when(F.contains(text, secret), F.regexp_replace(text, F.concat(
        F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])")),
        F.lit(REPLACEMENT))).otherwise(text))
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(clean).cast(docs.schema["n_chars"].dataType)
    return docs.join(secrets, row == secrets["_row"], "left").select(*(
        F.when(found.isNull(), docs[c]).otherwise(changed[c]).alias(c) if c in changed else docs[c] for c in docs.columns))
