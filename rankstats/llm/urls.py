"""URL verdicts from allow and block rules and, where no rule fits, from a character language model ratio.

The URLs that rules decide are the accepted and the rejected examples. For each kind a variable-order Markov model
gives the probability of a character after its longest known context; contexts are known once they have occurred
``LEAST_CONTEXT`` times, so the models grow with the examples. A context's counts are smoothed with the probabilities of
the next shorter one. A URL is rejected if its log-likelihood difference per character lies below a
threshold, which is calibrated on examples that the models haven't seen: it lets all but a set share of accepted URLs
pass.

Everything runs as Spark SQL functions. A null URL, or one without ``://``, has an empty host and path; the model
judges it from its characters, an empty one with a difference of zero. Repeated pages are judged alike. Without
examples of both kinds the model allows everything.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import saved

#: What other characters count as, and the characters that count as themselves; all digits count as 0.
OTHER, ALPHABET = "*", string.ascii_lowercase + "0" + "-._/:?=&%#~+@" + "^$*"
LONGEST_CONTEXT = 4
LEAST_CONTEXT = 8
SMOOTHING = 4.0
#: Stands in grams for all characters that never followed the context.
UNSEEN = " "


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z in lower case, and the path up to a query or fragment."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule, such as ``example.org/news/``, that fits the host or a parent domain and the path's start."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r.index("/"))):  # later ones win
        domain, slash, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def _spelled(url: Column) -> Column:
    """A URL over the alphabet, between a start and an end mark."""
    plain = F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "0" * 9)
    kept = F.regexp_replace(plain, r"[^a-z0\-._/:?=&%#~+@]", OTHER)
    return F.when(kept != "", F.concat(F.lit("^"), kept, F.lit("$"))).otherwise("")


def _places(spelled: DataFrame, *keep: str) -> DataFrame:
    """Each character after the first with up to LONGEST_CONTEXT characters before it, as the column widest."""
    at = spelled.filter("spelled <> ''").select(*keep, "spelled", F.explode(F.sequence(F.lit(2), F.length("spelled"))).alias("at"))
    first = F.greatest(F.col("at") - LONGEST_CONTEXT, F.lit(1))
    return at.select(*keep, F.col("spelled").substr(first, F.col("at") - first + 1).alias("widest"))


def _grams(places: DataFrame) -> DataFrame:
    """The places with a row for each context of their character, from none to the widest."""
    return places.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("widest")), lambda n: F.right("widest", n))).alias("gram"))


def _context(gram: str = "gram") -> Column:
    return F.col(gram).substr(F.lit(1), F.length(gram) - 1)


def train_ratio(examples: DataFrame) -> DataFrame:
    """What each known context and next character adds to the log-likelihood difference: (gram, weight).

    ``examples`` has the columns spelled and accepted. A gram's weight is relative to that of the gram without its
    first character, so the weights of all of a place's grams sum up to the longest known context's difference. A
    context's row with ``UNSEEN`` holds the weight of every character that never followed it.
    """
    places = _places(examples, "accepted").groupBy("widest").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    counts = _grams(places).groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).withColumn("context", _context())
    contexts = counts.groupBy("context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    known = saved(contexts.filter(F.col("all_good") + F.col("all_bad") >= LEAST_CONTEXT), "url-contexts")
    seen = saved(counts.join(known, "context"), "url-grams")
    chance = lambda n, total, shorter: (n + SMOOTHING * shorter) / (total + SMOOTHING)
    chances = lambda good, bad: (chance(F.col("good"), F.col("all_good"), good).alias("p_good"), chance(F.col("bad"), F.col("all_bad"), bad).alias("p_bad"))
    even = F.lit(1.0 / len(ALPHABET))
    done = seen.filter("context = ''").select("gram", *chances(even, even), F.lit(0.0).alias("shorter"))
    model = done
    for length in range(1, LONGEST_CONTEXT + 1):
        below = done.select(F.col("gram").alias("_tail"), F.col("p_good").alias("_good"), F.col("p_bad").alias("_bad"))
        longer = seen.filter(F.length("context") == length).withColumn("_tail", F.right("gram", F.lit(length)))
        done = longer.join(below, "_tail").select("gram", *chances(F.col("_good"), F.col("_bad")), F.log(F.col("_good") / F.col("_bad")).alias("shorter"))
        model = model.unionByName(done)
    weights = model.select("gram", (F.log(F.col("p_good") / F.col("p_bad")) - F.col("shorter")).alias("weight"))
    unseen = F.log((F.col("all_bad") + SMOOTHING) / (F.col("all_good") + SMOOTHING))
    return weights.unionByName(known.select(F.concat("context", F.lit(UNSEEN)).alias("gram"), unseen.alias("weight")))


def ratio_scores(spelled: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """(key, ratio): the log-likelihood difference per character of every URL that has characters.

    Weights are added up once for each distinct stretch of characters, and then looked up at each place of the URLs.
    """
    places = _places(spelled, key)
    grams = _grams(places.select("widest").distinct()).withColumn("unseen", F.concat(_context(), F.lit(UNSEEN)))
    others = model.filter(F.col("gram").endswith(UNSEEN)).select(F.col("gram").alias("unseen"), F.col("weight").alias("_other"))
    weighed = grams.join(others, "unseen").join(model, "gram", "left").groupBy("widest").agg(F.sum(F.coalesce("weight", "_other")).alias("weight"))
    found = places.join(saved(weighed, "url-weights"), "widest", "left")
    return found.groupBy(key).agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / F.count("*")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", wrongly_rejected: float = 0.05) -> DataFrame:
    """Every page's id, host, path, the rule that fits (or null), verdict (allow or block) and ratio."""
    host, path = host_and_path(F.col(url))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select(F.col(page_id).alias("_page"), host.alias("host"), path.alias("path"), _spelled(F.col(url)).alias("spelled"))
    judged = judged.withColumn("rule", rule).withColumn("by_rule", verdict)
    seen = F.crc32("spelled") % 5 != 0
    examples = judged.filter("by_rule IS NOT NULL").select("spelled", (F.col("by_rule") == "allow").alias("accepted"))
    model = saved(train_ratio(examples.filter(seen)), "url-model")
    scores = saved(ratio_scores(judged.filter("spelled <> ''").select("spelled").distinct().withColumn("_url", F.col("spelled")), model, "_url"), "url-ratios")
    unseen = examples.filter(~seen).join(scores, F.col("spelled") == F.col("_url"))
    limits = unseen.agg(F.percentile_approx(F.when(F.col("accepted"), F.col("ratio")), wrongly_rejected).alias("least"), F.count_if(~F.col("accepted")).alias("bad")).first()
    least = limits["least"] if limits["least"] is not None and limits["bad"] else float("-inf")
    ratio = F.coalesce("ratio", F.lit(0.0))
    return judged.join(scores, F.col("spelled") == F.col("_url"), "left").select(
        F.col("_page").alias(page_id), "host", "path", "rule", F.coalesce("by_rule", F.when(ratio >= least, "allow").otherwise("block")).alias("verdict"), ratio.alias("ratio")
    )
