r"""Surrogates for personal data in texts.

Every mention of an e-mail address, phone or card number, IP address,
secret token or titled person is replaced by an invented value of the same
type and format: digits stay digits between the same separators, a phone
keeps its first digit, a token its length, and a person the script of the
name and the gender of the title.

Surrogates are derived from a secret key, so one entity has one surrogate
in all documents and runs, however it is spelled (``+1 (017) 555-7713`` and
``1 017 555 7713`` are one number).  Different entities never share one, nor
does a surrogate equal an entity of the corpus: all entities are checked
against each other, and those that collide draw again.  This works on the
table of distinct entities, which is small beside the texts.

Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.materialize import materialize

MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|господин|Господин|κύριος|Κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|госпожа|Госпожа|κυρία|Κυρία"
OTHER_TITLES = "Dr|Prof|Professor|Doctor"
TITLES = f"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})"
# Repeated groups are possessive: otherwise matching a very long one recurses too deeply.
EMAIL = r"[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
TOKEN = r"(?=[0-9a-fA-F]*[a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)"
ADDRESS_6 = (r"(?=[0-9a-fA-F:]*:[0-9a-fA-F]*:)(?=[0-9a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\p{L}\p{N}:])"
             r"|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){1,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,4})?(?![\p{L}\p{N}:])")
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
# Not lists of years.
CARD = r"(?!(?:(?:1\d|20)\d\d[ -]){3})\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])"
# Eight to fifteen digits in groups of any length, after a plus or a word that announces a phone.
DIGITS = r"\(?\d(?:\)?[ .-]?\(?\d){7,14}(?![\p{L}\p{N}])"
ANNOUNCED = r"(?<=\b(?:[Cc]all|[Tt]el|[Pp]hone|[Mm]obile|[Ff]ax|[Тт]ел|[Тт]елефон)[.:]{0,2} {0,2})"
DATE = r"\d{4}[.-]\d{1,2}[.-]\d{1,2}(?!\d)|\d{1,2}[.-]\d{1,2}[.-]\d{4}(?!\d)"
# Other numbers are phones only in the usual national forms: area code in parentheses, 3-3-4, 8-912-345-67-89, 01 23 45 67 89.
NATIONAL = (r"(?:(?:\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
            r"|[78][ -]\d{3}[ -]\d{3}[ -]?\d{2}[ -]?\d{2}|[78]\d{10}|0\d(?:[ .-]\d{2}){4}|0\d{9})(?![\p{L}\p{N}]|[.-]\d)")
PHONE = rf"\+{DIGITS}|{NATIONAL}|{ANNOUNCED}(?!{DATE}){DIGITS}"
PERSON = rf"{TITLES}\.? \p{{Lu}}[\p{{L}}\p{{M}}'-]*+(?: \p{{Lu}}[\p{{L}}\p{{M}}'-]*+)?"
# An entity starts where no word is under way.
ENTITY = rf"(?<![\p{{L}}\p{{M}}\p{{N}}._%+@-])(?:{EMAIL}|{TOKEN}|{ADDRESS}|{ADDRESS_6}|{ACCOUNT}|{CARD}|{PHONE}|{PERSON})"

SYLLABLES = {"latin": "ba be bo da de do fa fe fo ga go ka ke ko la le lo ma me mo na ne no ra re ro sa ta te to va vo",
             "greek": "βα βε βο δα δε δο φα φε φο γα γε γο κα κε κο λα λε λο μα με μο να νε νο ρα ρε ρο σα τα τε το",
             "cyrillic": "ба бе бо да де до фа фе фо га го ка ке ко ла ле ло ма ме мо на не но ра ре ро са та те то ва во"}
# Endings of given names and surnames, by gender; names after titles such as Dr. show none.
ENDINGS = {("latin", "male"): ("n", "rson"), ("latin", "female"): ("lia", "rson"), ("latin", ""): ("l", "rson"),
           ("cyrillic", "male"): ("н", "ров"), ("cyrillic", "female"): ("лия", "рова"), ("cyrillic", ""): ("ль", "ренко"),
           ("greek", "male"): ("νης", "ριδης"), ("greek", "female"): ("λια", "ριδου"), ("greek", ""): ("λις", "ρακι")}
# Draws of an unchanged length, after which a number or name grows to find a free value.
EQUAL_LENGTH_DRAWS = 8
MAX_DRAWS = 64


def entity_kind(entity: Column) -> Column:
    """The type of a matched entity."""
    def whole(pattern: str) -> Column:
        return entity.rlike(f"^(?:{pattern})$")

    return (F.when(entity.contains("@"), "email").when(whole(PERSON), "person").when(whole(TOKEN), "token")
             .when(whole(ADDRESS), "address").when(whole(ADDRESS_6), "address 6").when(whole(ACCOUNT), "account")
             .when(whole(CARD), "card").otherwise("phone"))


def canonical(kind: Column, entity: Column) -> Column:
    """One spelling for all mentions of an entity."""
    return (F.when(kind.isin("email", "token", "address", "address 6"), F.lower(entity))
             .when(kind == "person", F.lower(F.regexp_replace(entity, rf"^{TITLES}\.? ", "")))
             .when(kind == "account", F.replace(entity, F.lit(" "), F.lit("")))
             .otherwise(F.regexp_replace(entity, r"\D", "")))


def random_digits(seed: Column, part: int) -> Column:
    """64 digits drawn from a seed."""
    return F.translate(F.sha2(F.concat(seed, F.lit(f"/{part}")), 256), "abcdef", "159370")


def random_name(seed: Column, part: int, script: str, syllables: Column) -> Column:
    letters = F.array(*map(F.lit, SYLLABLES[script].split()))
    digest = F.sha2(F.concat(seed, F.lit(f"/{part}")), 256)
    picks = F.transform(F.sequence(F.lit(0), syllables - 1), lambda i: F.get(
        letters, F.pmod(F.conv(F.substr(digest, i * 2 + 1, F.lit(2)), 16, 10).cast("int"), F.size(letters))))
    return F.initcap(F.concat_ws("", picks))


def draw(secret: str) -> Column:
    """The surrogate's canonical form from ``kind``, ``canon``, ``gender``, ``script`` and ``draws``."""
    seed = F.concat_ws("|", F.lit(secret), "kind", "canon", F.col("draws").cast("string"))
    longer = F.greatest(F.col("draws") - EQUAL_LENGTH_DRAWS, F.lit(0))
    length = F.length("canon")
    digits = F.concat(*(random_digits(seed, i) for i in range(3)))
    octets = F.concat_ws(".", *(F.pmod(F.conv(F.substr(F.sha2(seed, 256), F.lit(i * 4 + 1), F.lit(4)), 16, 10)
                                       .cast("int"), F.lit(223 if i == 0 else 254)) + 1 for i in range(4)))
    hexadecimal = F.concat(*(F.sha2(F.concat(seed, F.lit(f"/{i}")), 256) for i in range(3)))
    groups = F.concat_ws(":", *(F.substr(F.sha2(seed, 256), F.lit(i * 4 + 1), F.lit(4)) for i in range(8)))
    mailbox = F.concat(F.translate(F.substr(F.sha2(seed, 256), F.lit(1), F.lit(14)), "0123456789", "ghkmnprstv"),
                       F.lit("@example.com"))
    name = F.lit(None).cast("string")
    for (script, gender), (given, surname) in ENDINGS.items():
        name = F.when((F.col("script") == script) & (F.col("gender") == gender), F.when(
            F.col("kind") == "surname", F.concat(random_name(seed, 1, script, longer + 4), F.lit(surname))).otherwise(
            F.concat(random_name(seed, 2, script, longer + 2), F.lit(given)))).otherwise(name)
    return (F.when(F.col("kind") == "email", mailbox)
             .when(F.col("kind") == "token", F.substr(hexadecimal, F.lit(1), length + longer))
             .when(F.col("kind") == "address", octets)
             .when(F.col("kind") == "address 6", groups)
             .when(F.col("kind").isin("given name", "surname"), name)
             .when(F.col("kind") == "account", F.substr(digits, F.lit(1), F.length(F.regexp_replace("canon", r"\D", "")) + longer))
             .otherwise(F.concat(F.substr("canon", F.lit(1), F.lit(1)),
                                 F.substr(digits, F.lit(1), length - 1 + longer))))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``(kind, canon, surrogate)`` from distinct ``entities``, one to one.

    An entity whose surrogate another one holds, or which is itself an
    entity of the corpus, draws again until none collides.
    """
    state = materialize(entities.withColumn("draws", F.lit(0)).withColumn("surrogate", draw(secret)), "surrogates")
    for _ in range(MAX_DRAWS):
        taken = entities.select("kind", F.lower("canon").alias("real"), F.lit(True).alias("is_real")).distinct()
        order = Window.partitionBy("kind", F.lower("surrogate")).orderBy("draws", "canon", "gender")
        checked = (state.withColumn("nth", F.row_number().over(order))
                        .withColumn("form", F.lower("surrogate"))
                        .join(taken.withColumnRenamed("kind", "real_kind"),
                              (F.col("kind") == F.col("real_kind")) & (F.col("form") == F.col("real")), "left")
                        .withColumn("again", (F.col("nth") > 1) | F.col("is_real").isNotNull())
                        .drop("nth", "form", "real_kind", "real", "is_real"))
        checked = materialize(checked, "surrogates_checked")
        if checked.where("again").isEmpty():
            return state
        redrawn = checked.withColumn("draws", F.col("draws") + F.col("again").cast("int"))
        state = materialize(redrawn.withColumn("surrogate", F.when(F.col("again"), draw(secret))
                                               .otherwise(F.col("surrogate"))).drop("again"), "surrogates")
    raise RuntimeError(f"no free surrogates after {MAX_DRAWS} draws")


def fill_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order; digits left over follow at the end."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, char: Column) -> Column:
        is_digit = char.rlike(r"^\d$")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1)))
                                 .otherwise(char)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(template, ""), start, step,
                       lambda done: F.concat(done["text"], F.substr(digits, done["next"], F.length(digits))))


def surrogate_dictionary(entities: DataFrame, secret: str) -> DataFrame:
    """``(entity, shown, name, shown_name)`` for distinct mentions.

    ``name`` is a person's name without the title.  Given names and surnames
    have surrogates of their own, so that all forms of a name match.
    """
    kind = entity_kind(F.col("entity"))
    names = F.split("canon", " ")
    gender = F.when(F.col("entity").rlike(rf"^(?:{FEMALE_TITLES})\b"), "female").when(
        F.col("entity").rlike(rf"^(?:{MALE_TITLES})\b"), "male").otherwise("")
    given = F.struct(F.lit("given name").alias("kind"), names[0].alias("canon"), "gender")
    # Latin surnames show no gender: Mr and Mrs Smith share theirs.
    surname = F.struct(F.lit("surname").alias("kind"), F.element_at(names, -1).alias("canon"),
                       F.when(F.col("script") == "latin", "").otherwise(F.col("gender")).alias("gender"))
    parts = (F.when(F.col("kind") != "person", F.array(F.struct("kind", "canon", F.lit("").alias("gender"))))
              .when(F.size(names) > 1, F.array(given, surname)).otherwise(F.array(surname)))
    same_name = Window.partitionBy("part.kind", "part.canon")
    spellings = materialize(
        entities.withColumn("kind", kind).withColumn("canon", canonical(F.col("kind"), F.col("entity")))
                .withColumn("gender", gender)
                .withColumn("script", F.when(F.col("canon").rlike(r"\p{IsCyrillic}"), "cyrillic")
                            .when(F.col("canon").rlike(r"\p{IsGreek}"), "greek").otherwise("latin"))
                .select("entity", F.col("kind").alias("type"), "script", F.posexplode(parts).alias("nth", "part"))
                # A title such as Dr. leaves the gender to other mentions of the name.
                .select("entity", "type", "script", "nth", "part.kind", "part.canon",
                        F.when(F.col("part.gender") != "", F.col("part.gender"))
                        .otherwise(F.max("part.gender").over(same_name)).alias("gender")), "entity_spellings")
    surrogates = assign_surrogates(spellings.select("kind", "canon", "gender", "script").distinct(), secret)
    whole = (spellings.join(surrogates.drop("script", "draws"), ["kind", "canon", "gender"]).groupBy("entity", "type")
                      .agg(F.array_sort(F.collect_list(F.struct("nth", "surrogate"))).alias("parts"))
                      .select("entity", "type", F.concat_ws(" ", "parts.surrogate").alias("surrogate")))
    title = F.regexp_extract("entity", rf"^{TITLES}\.? ", 0)
    shown = (F.when(F.col("type").isin("card", "phone", "account"), fill_digits(F.col("entity"), F.col("surrogate")))
              .when(F.col("type") == "person", F.concat(title, "surrogate"))
              .when((F.col("type") == "token") & (F.col("entity") == F.upper("entity")), F.upper("surrogate"))
              .otherwise(F.col("surrogate")))
    name = F.when(F.col("type") == "person", F.substr("entity", F.length(title) + 1))
    return whole.select("entity", shown.alias("shown"), name.alias("name"), F.col("surrogate").alias("shown_name"))


def whole_name(name: Column) -> Column:
    """A pattern for ``name`` where it is not part of longer words."""
    return F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}])\Q"), name, F.lit(r"\E(?![\p{L}\p{M}\p{N}])"))


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, plus ``n_replaced``.

    Needs ``doc_id`` and ``text``; other columns are kept as they are, and an
    input column named ``n_replaced`` is replaced.  Everything outside the
    mentions stays untouched.  Null stays null and counts 0 mentions, as do
    texts without any.  Repeated rows get equal results; an empty table
    gives an empty result.
    """
    key = F.sha2(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"), 256)
    found = documents.select(key.alias("text_key"), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("all"))
    # With an inner explode the optimizer would search every text twice, first to see if it has any.
    mentions = materialize(found.select("text_key", F.posexplode_outer("all").alias("at", "entity"))
                                .where("entity is not null"), "mentions")
    dictionary = surrogate_dictionary(mentions.select("entity").distinct(), secret)
    replacements = (mentions.join(dictionary, "entity").groupBy("text_key")
                            .agg(F.array_sort(F.collect_set(F.struct("at", "shown"))).alias("replacements"),
                                 F.array_sort(F.collect_set(F.when(F.col("name").contains(" "), F.struct("name", "shown_name"))))
                                 .alias("names")))
    between = F.split("text", ENTITY, -1)
    rewritten = F.concat_ws("", F.transform(F.arrays_zip(between.alias("text"), F.col("replacements.shown").alias("shown")),
                                            lambda part: F.concat(part["text"], F.coalesce(part["shown"], F.lit("")))))
    result = (documents.select(F.struct("*").alias("row"), "text", key.alias("text_key"))
                       .join(replacements, "text_key", "left")
                       .select("row", "text", "names", F.size("replacements").alias("n"),
                               F.when(F.col("replacements").isNotNull(), rewritten).alias("rewritten")))
    # Full names that a text gives with a title are also replaced where it leaves the title out.
    untitled = F.aggregate("names", F.col("rewritten"), lambda text, n: F.regexp_replace(text, whole_name(n["name"]), n["shown_name"]))
    more = F.aggregate("names", F.lit(0), lambda count, n: count + F.regexp_count("rewritten", whole_name(n["name"])))
    others = [F.col("row")[c].alias(c) if c.lower() != "text" else
              F.when(F.col("rewritten").isNull(), F.col("text")).otherwise(untitled).alias(c)
              for c in documents.columns if c.lower() != "n_replaced"]
    return result.select(*others, F.when(F.col("rewritten").isNull(), 0).otherwise(F.col("n") + more).alias("n_replaced"))
