"""Deterministic sample calls built from an events table.

Each event seeds one raw call. Every choice is a *draw*: the first eight hex digits of
``md5(salt || ':' || event_id)`` as an integer, modulo the number of options. A draw
depends only on the event, never on partitioning or order, so the same events always
give the same calls, on any cluster.

A transcript is a greeting, three to six exchanges (the first fixed), an optional
upsell offer, a close (a sale phrase or a deferral) and a farewell. 30% of calls
convert and 15% of those carry an upsell; the customer's mood leans positive when
converting. Known dirt is injected by ``event_id % 100`` so that every reject reason
and every cleaning rule is exercised:

====  =======================================================
90    agent_name null (missing field)
91    call_id '' (blank id)
92    timestamp with a 'Z' zone suffix (bad timestamp)
93    transcript of only white space and control characters
94    agent name in mixed case with extra spaces
95    agent_name '' (shown as 'Unknown Agent')
96    tabs, newlines and control characters in the transcript
97    call_id of event ``event_id - 10`` (a duplicate)
98    transcript opening with an upsell cue and a 10-digit number
====  =======================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Invented agent names; the first twelve are drawn, the last one takes events 0-2.
AGENTS = (
    "Ada Kwan", "Bruno Salas", "Chiara Novak", "Dmitri Osei", "Elif Brandt", "Farah Lindgren",
    "Goran Mbatha", "Hana Ferreira", "Ivo Castell", "Jun Okonkwo", "Keira Duval", "Lior Haddad",
)
RARE_AGENT = "Mina Sorensen"

GREETINGS = (
    "Agent: Hello, this is {name} on the accounts desk. How can I assist today?",
    "Agent: Good afternoon, {name} speaking. What can I do for you?",
    "Agent: Thanks for holding, my name is {name}. How may I assist?",
    "Agent: Hi there, you are through to {name} in customer care.",
)
OPENING = "Customer: I am calling about my monthly bill. Agent: Let me pull up the account details."
NEUTRAL_LINES = (
    "Customer: Could you check the renewal date?",
    "Customer: The router restarts every evening.",
    "Customer: What does the standard tariff cover?",
    "Customer: My card was charged twice in March.",
    "Customer: Is the outage in my street fixed now?",
    "Customer: The parcel arrived a day late.",
)
REPLIES = (
    "Agent: I can see the last payment went through on Tuesday.",
    "Agent: The engineer can visit on Thursday morning.",
    "Agent: Your contract runs until next spring.",
    "Agent: I have noted that on the ticket for you.",
    "Agent: The refund will show within five working days.",
    "Agent: Could you confirm the postcode on the account?",
)
POSITIVE_LINES = (
    "Customer: That is great, thank you.",
    "Customer: You have been really helpful.",
    "Customer: Wonderful, that sorts it out.",
    "Customer: I am pleased with how quickly this went.",
    "Customer: Excellent, much appreciated.",
    "Customer: I would recommend you to my neighbour.",
)
NEGATIVE_LINES = (
    "Customer: This is terrible, it keeps happening.",
    "Customer: I am frustrated with the delays.",
    "Customer: Honestly the app is useless.",
    "Customer: I am not happy about the charges.",
    "Customer: That was a rude reply last time.",
    "Customer: It is never satisfying, the service is poor.",
)
# One sale phrase per conversion pattern, in pattern order.
SALE_LINES = (
    "Customer: Yes, please book the engineer visit.",
    "Customer: Sign me up for that.",
    "Customer: Let's proceed with the change.",
    "Customer: I'll take the new tariff.",
    "Customer: That sounds perfect, let us do it.",
    "Customer: I'm ready to switch today.",
    "Customer: Count me in.",
    "Customer: Let's get started then.",
    "Customer: I want to go with that option.",
    "Customer: Please go ahead with the order.",
)
DEFERRALS = (
    "Customer: I need to think about it and call back.",
    "Customer: Not today, maybe next month.",
    "Customer: Let me talk it over at home first.",
)
# One offer per upsell cue, in cue order.
UPSELL_OFFERS = (
    "Agent: How about our premium package for {price}?",
    "Agent: There is an extended warranty for {price}.",
    "Agent: I could add the streaming bundle for {price}.",
    "Agent: We also offer extra features for {price}.",
    "Agent: Express delivery would be {price}.",
    "Agent: Our maintenance plan costs {price}.",
    "Agent: Insurance coverage comes to {price}.",
    "Agent: An installation service is {price}.",
)
PRICES = ("$15", "$29.99", "$45", "$64.50", "$89", "$120", "$1,200.00", "$2,499")
FAREWELLS = (
    "Agent: Thank you for calling, goodbye.",
    "Agent: Is there anything else? Take care.",
    "Agent: Thanks for your time today.",
)
CONTROL_ONLY = " \t\n\x00\x1f\x7f \x0b "
OVERFLOW_OPENING = "add the line 5551234567 please. "

TIMESTAMP_SHAPES = 4
MAX_EXTRA_EXCHANGES = 5


def draw(salt: str, n: int, event_id: Column | None = None) -> Column:
    """The event's draw for ``salt``, an integer in [0, n)."""
    key = F.col("event_id") if event_id is None else event_id
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n


def _pick(options: tuple[str, ...], salt: str) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (draw(salt, len(options)) + 1).cast("int"))


def _padded_hex(value: Column, width: int) -> Column:
    digits = F.upper(F.hex(value))
    return F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))


def _timestamp_text(ts: Column) -> Column:
    shape = draw("format", TIMESTAMP_SHAPES)
    t_form = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    unpadded = F.concat_ws(
        "",
        F.year(ts).cast("string"), F.lit("-"), F.month(ts).cast("string"), F.lit("-"),
        F.dayofmonth(ts).cast("string"), F.lit(" "), F.hour(ts).cast("string"), F.lit(":"),
        F.minute(ts).cast("string"), F.lit(":"), F.second(ts).cast("string"),
    )
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(shape == 0, t_form)
        .when(shape == 1, F.date_format(ts, "yyyy-MM-dd HH:mm:ss"))
        .when(shape == 2, F.concat(t_form, F.lit("."), F.date_format(ts, "SSSSSS")))
        .otherwise(unpadded)
    )


def _with_name(template_col: Column, name: Column) -> Column:
    return F.replace(template_col, F.lit("{name}"), name)


def _transcript(agent: Column) -> Column:
    converts = draw("convert", 100) < 30
    upsells = converts & (draw("upsell", 100) < 15)
    mood_draw = draw("mood", 100)
    mood = (
        F.when(converts & (mood_draw < 70), "positive")
        .when(converts & (mood_draw < 95), "neutral")
        .when(converts, "negative")
        .when(mood_draw < 20, "positive")
        .when(mood_draw < 70, "neutral")
        .otherwise("negative")
    )
    first_name = F.coalesce(F.nullif(F.split(F.trim(agent), " ")[0], F.lit("")), F.lit("the team"))
    greeting = _with_name(_pick(GREETINGS, "greeting"), first_name)
    exchanges = draw("exchanges", 4) + 3
    turns = []
    for k in range(2, 2 + MAX_EXTRA_EXCHANGES):
        moody = (mood != "neutral") & (draw(f"moody{k}", 100) < 40)
        line = (
            F.when(moody & (mood == "positive"), _pick(POSITIVE_LINES, f"pos{k}"))
            .when(moody, _pick(NEGATIVE_LINES, f"neg{k}"))
            .otherwise(_pick(NEUTRAL_LINES, f"line{k}"))
        )
        turns.append(F.when(exchanges >= k, F.concat_ws(" ", line, _pick(REPLIES, f"reply{k}"))))
    offer = F.when(
        upsells, F.replace(_pick(UPSELL_OFFERS, "product"), F.lit("{price}"), _pick(PRICES, "price"))
    )
    close = F.when(converts, _pick(SALE_LINES, "sale")).otherwise(_pick(DEFERRALS, "deferral"))
    return F.concat_ws(" ", greeting, F.lit(OPENING), *turns, offer, close, _pick(FAREWELLS, "farewell"))


def synthesize_calls(events: DataFrame) -> DataFrame:
    """One raw call per events row: call_id, agent_name, timestamp, transcript_text and
    source_file, with the dirt listed in the module description."""
    eid = F.col("event_id")
    dirt = eid % 100
    agent = (
        F.when(eid.between(0, 2), F.lit(RARE_AGENT))
        .otherwise(F.element_at(F.array(*[F.lit(a) for a in AGENTS]), (draw("agent", len(AGENTS)) + 1).cast("int")))
    )
    base = events.select(
        eid,
        F.col("ts"),
        agent.alias("_agent"),
    ).withColumn("_text", _transcript(F.col("_agent")))
    words = F.split(F.col("_agent"), " ")
    mixed_case = F.concat(
        F.lit("  "), F.lower(words[0]), F.lit("   "), F.upper(F.element_at(words, -1)), F.lit(" ")
    )
    call_id = F.concat(F.lit("CALL_"), _padded_hex(eid, 8))
    earlier_id = F.concat(F.lit("CALL_"), _padded_hex(eid - 10, 8))
    stamp = _timestamp_text(F.col("ts"))
    text = F.col("_text")
    return base.select(
        F.when(dirt == 91, F.lit("")).when((dirt == 97) & (eid >= 10), earlier_id).otherwise(call_id).alias("call_id"),
        F.when(dirt == 90, F.lit(None).cast("string"))
        .when(dirt == 95, F.lit(""))
        .when(dirt == 94, mixed_case)
        .otherwise(F.col("_agent"))
        .alias("agent_name"),
        F.when(dirt == 92, F.concat(stamp, F.lit("Z"))).otherwise(stamp).alias("timestamp"),
        F.when(dirt == 93, F.lit(CONTROL_ONLY))
        .when(dirt == 96, F.concat(F.lit("\t"), F.replace(text, F.lit(" Agent:"), F.lit("\n\x07 Agent:")), F.lit("\x00\n")))
        .when(dirt == 98, F.concat(F.lit(OVERFLOW_OPENING), text))
        .otherwise(text)
        .alias("transcript_text"),
        F.concat(
            F.when(F.length(eid.cast("string")) >= 12, eid.cast("string")).otherwise(F.lpad(eid.cast("string"), 12, "0")),
            F.lit(".json"),
        ).alias("source_file"),
    )
