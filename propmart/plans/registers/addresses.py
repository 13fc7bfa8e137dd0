"""Resolve address variants in the releases and stored sales to one id per real address.

An address is a street, a house number and a suffix. Neither the code nor the name uniquely
identifies a street: codes repeat across communes and within merged communes, and a commune can have
two streets with the same name. Street matching therefore requires two attributes to agree.

1. Map communes to their current code and parcels to their original id (*site*); normalise names.
2. Cluster *spellings* that have both a code and a name within their commune. Two spellings match if
   they have the same code and similar names, or share sites and either the code or the name. Each
   spelling links only to its best-supported match among more frequent spellings, so a bad row that
   mixes up two streets is assigned to one of them and cannot merge their clusters.
3. Assign each mention without a code or name to a street using the highest-priority matching rule.
   These mentions never link two streets, so an ambiguous mention cannot merge them.
4. Impute a missing house number when the site has only one on that street.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.concurrency import run_concurrently
from propmart.functions.addresses import (
    house_number,
    house_suffix,
    normalize_text,
    street_name,
)
from propmart.model import Model
from propmart.operators.dedup import dedup_keep_first, distinct_values
from propmart.operators.graph import follow_chains
from propmart.operators.joins import balanced_join, lookup_left
from propmart.operators.similarity import MAX_EDITS, find_near_duplicates
from propmart.plans.flat import select_clean_columns, select_keyed_rows
from propmart.plans.registers.territory import resolve_current_communes, parcel_lineage
from propmart.sources.scratch import materialize, stage

# Columns that identify a mention: an address as it appears in a source row.
MENTION_COLUMNS = (
    "code_commune",
    "id_parcelle",
    "adresse_numero",
    "adresse_suffixe",
    "adresse_code_voie",
    "adresse_nom_voie",
)

_SPELLING_KEY = ["commune", "code", "name"]
# Minimum fraction of a spelling's rows that must be on shared sites for it to match another.
# A few rows with a wrong code or name stay well below this threshold.
_MIN_SUPPORT = 0.2


def resolve_addresses(flat: DataFrame, model: Model) -> DataFrame:
    """Return one row per distinct address mention, with its ``address_id`` and canonical form.

    ``MENTION_COLUMNS`` keep their cleaned or stored values, so they serve as the join key to the
    source rows. ``matched_by`` names the rule that resolved the street. The ids are null for a
    mention with no resolved street.
    """
    mentions = materialize(_normalize_mentions(flat, model))
    is_complete = "commune IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL"
    complete = materialize(_cluster_spellings(mentions.filter(is_complete)))
    partial = materialize(
        _resolve_partial_mentions(mentions.filter(f"NOT ({is_complete})"), complete)
    )

    def build_id_expr(columns: str) -> str:
        return f"CASE WHEN street IS NOT NULL THEN md5(to_json(struct({columns}))) END"

    return _impute_house_numbers(complete.unionByName(partial)).selectExpr(
        f"{build_id_expr('street, house')} AS address_id",
        f"{build_id_expr('street')} AS street_id",
        "commune AS current_commune",
        "street.name AS street_name",
        "house.number AS house_number",
        "house.suffix AS house_suffix",
        "matched_by",
        *MENTION_COLUMNS,
        "row_count",
    )


def _normalize_mentions(flat: DataFrame, model: Model) -> DataFrame:
    """Return distinct mentions with ``commune``, ``site``, ``code``, ``name`` and ``house``."""
    stored = lookup_left(model.sales, model.parcels, ["id_parcelle"], ["code_commune"])
    # A stored street name is only valid for the commune stored with it, so join on both columns.
    street_key = ["adresse_code_voie", "code_commune"]
    stored = lookup_left(stored, model.streets, street_key, ["adresse_nom_voie"])
    rows = (
        select_clean_columns(flat, *MENTION_COLUMNS)
        .select(*MENTION_COLUMNS)
        .unionByName(stored.select(*MENTION_COLUMNS))
    )
    mention_counts = rows.groupBy(*MENTION_COLUMNS).agg(F.expr("count(*) AS row_count"))

    jobs = {
        "mentions": lambda: _with_standard_forms(stage(mention_counts)),
        "communes": lambda: resolve_current_communes(flat),
        "sites": lambda: _resolve_sites(flat, model),
    }
    results = run_concurrently(flat.sparkSession, jobs)
    mentions = lookup_left(
        results["mentions"], results["communes"], ["code_commune"], ["current_code"]
    )
    return lookup_left(
        mentions, results["sites"], ["id_parcelle"], ["origin_id"]
    ).selectExpr(
        *MENTION_COLUMNS,
        "row_count",
        "upper(coalesce(current_code, code_commune)) AS commune",
        "upper(coalesce(origin_id, id_parcelle)) AS site",
        *("code", "name", "house"),
    )


def _with_standard_forms(mentions: DataFrame) -> DataFrame:
    """Add ``code``, ``name`` and ``house``, normalising each distinct value only once."""
    mentions = mentions.selectExpr(
        "*", "struct(adresse_numero, adresse_suffixe) AS door"
    )
    suffix_expr = house_suffix("door.adresse_numero", "door.adresse_suffixe")
    house_expr = f"CASE WHEN number IS NOT NULL THEN struct(number, {suffix_expr} AS suffix) END AS house"
    codes, names, house_numbers = (
        distinct_values(mentions, column).selectExpr("*", expr)
        for column, expr in (
            ("adresse_code_voie", f"{normalize_text('adresse_code_voie')} AS code"),
            ("adresse_nom_voie", f"{normalize_text('adresse_nom_voie')} AS words"),
            ("door", f"{house_number('door.adresse_numero')} AS number"),
        )
    )
    names = names.selectExpr("adresse_nom_voie", f"{street_name('words')} AS name")
    jobs = {
        "adresse_code_voie": lambda: stage(codes),
        "adresse_nom_voie": lambda: stage(names),
        "door": lambda: stage(house_numbers.selectExpr("door", house_expr)),
    }
    for column, lookup in run_concurrently(mentions.sparkSession, jobs).items():
        mentions = balanced_join(mentions, lookup, [column], "left")
    return mentions.drop("door")


def _resolve_sites(flat: DataFrame, model: Model) -> DataFrame:
    """Build parcel lineage from stored former ids, falling back to the most often published."""
    link_columns = ["id_parcelle", "ancien_id_parcelle"]
    published = select_keyed_rows(flat, link_columns).groupBy(*link_columns).count()
    links = published.unionByName(
        model.parcels.select(*link_columns), allowMissingColumns=True
    )
    links = links.filter("id_parcelle != ancien_id_parcelle")
    order_by = [F.desc_nulls_first("count"), "ancien_id_parcelle"]
    return parcel_lineage(dedup_keep_first(links, ["id_parcelle"], order_by))


def _cluster_spellings(mentions: DataFrame) -> DataFrame:
    """Add ``street``: the commune, code and name of the most frequent spelling in the cluster."""
    # Nodes sort by descending frequency, and a spelling only links to one that sorts before it.
    node_expr = f"struct(-sum(row_count) AS rarity, {', '.join(_SPELLING_KEY)}) AS node"
    spellings = materialize(mentions.groupBy(*_SPELLING_KEY).agg(F.expr(node_expr)))

    # Only codes with multiple names need fuzzy matching.
    ambiguous_codes = spellings.groupBy("commune", "code").count().filter("count > 1")
    candidates = materialize(
        balanced_join(spellings, ambiguous_codes, ["commune", "code"], "left_semi")
    )
    fuzzy_matches = find_near_duplicates(candidates, ["commune", "code"], "name")
    for side in "ab":
        nodes = candidates.toDF("commune", "code", f"text_{side}", side)
        fuzzy_matches = balanced_join(
            fuzzy_matches, nodes, ["commune", "code", f"text_{side}"]
        )
    fuzzy_matches = fuzzy_matches.selectExpr(
        "greatest(a, b) node", "least(a, b) successor", "2D support"
    )

    matches = fuzzy_matches.unionByName(_match_spellings_by_site(mentions, spellings))
    best_matches = dedup_keep_first(matches, ["node"], [F.desc("support"), "successor"])
    street = F.coalesce("end", "node").dropFields("rarity")
    roots = lookup_left(spellings, follow_chains(best_matches), ["node"], ["end"])
    streets = stage(roots.select(*_SPELLING_KEY, street.alias("street")))
    resolved = lookup_left(mentions, streets, _SPELLING_KEY, ["street"])
    return resolved.withColumn("matched_by", F.lit("code and name"))


def _match_spellings_by_site(mentions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings that share a code or name on the same site.

    ``support`` is the number of matched rows as a fraction of the less frequent spelling's rows.
    """
    site_key = ["commune", "site"]
    blocking_key = ["commune", "site", "part"]
    site_counts = materialize(
        mentions.filter("site IS NOT NULL")
        .groupBy(*_SPELLING_KEY, "site")
        .agg(F.expr("sum(row_count) AS here"))
    )
    # Most sites have a single spelling and cannot produce a pair, so filter them out early.
    ambiguous_sites = stage(site_counts.groupBy(*site_key).count().filter("count > 1"))
    candidates = balanced_join(site_counts, ambiguous_sites, site_key, "left_semi")
    candidates = balanced_join(candidates, spellings, _SPELLING_KEY)
    part_expr = "explode(array('code ' || code, 'name ' || name)) AS part"
    exploded = materialize(candidates.selectExpr(*site_key, part_expr, "node", "here"))
    # Pair each spelling only with the most frequent one in its block to avoid quadratic growth.
    anchors = exploded.groupBy(*blocking_key).agg(
        F.expr("min(struct(-here AS fewer, node)) AS anchor")
    )
    return (
        balanced_join(exploded, anchors, blocking_key)
        .filter("node != anchor.node")
        .selectExpr(
            "*",
            "greatest(node, anchor.node) rarer",
            "least(node, anchor.node) successor",
        )
        .groupBy("rarer", "successor")
        .agg(F.expr("sum(here) / -rarer.rarity AS support"))
        .filter(f"support >= {_MIN_SUPPORT}")
        .withColumnRenamed("rarer", "node")
    )


def _resolve_partial_mentions(partial: DataFrame, complete: DataFrame) -> DataFrame:
    """Add ``street`` to mentions missing a code or name by matching them to complete mentions."""
    # Highest priority first. A code alone is only valid within the commune of the source row.
    match_rules = {
        "site and code": ("commune", "site", "code"),
        "site and name": ("commune", "site", "name"),
        "code": ("code_commune", "code"),
        "name": ("commune", "name"),
        "parcel": ("commune", "id_parcelle"),
    }

    def with_match_keys(mentions: DataFrame, by_code: bool) -> DataFrame:
        stack_args = [
            f"{priority}, '{label}', concat({', chr(0), '.join(columns)})"
            for priority, (label, columns) in enumerate(match_rules.items())
            if ("code" in columns) == by_code
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (strength, matched_by, clue)"
        return (
            mentions.drop("matched_by")
            .selectExpr("*", stack_expr)
            .filter("clue IS NOT NULL")
        )

    # Rules without a code apply only to mentions without one, so count votes only for their keys.
    missing_code = stage(with_match_keys(partial.filter("code IS NULL"), by_code=False))
    lookup_keys = stage(missing_code.select("strength", "clue").distinct())
    reference_rows = balanced_join(
        with_match_keys(complete, by_code=False),
        lookup_keys,
        lookup_keys.columns,
        "left_semi",
    )
    votes = (
        with_match_keys(complete, by_code=True)
        .unionByName(reference_rows)
        .groupBy("strength", "clue", "street")
        .agg(F.expr("sum(row_count) AS votes"))
    )
    street_lookup = dedup_keep_first(
        votes, ["strength", "clue"], [F.desc("votes"), "street"]
    )
    no_conflict = f"""matched_by != 'parcel' OR code IS NULL
                      AND (name IS NULL OR levenshtein(name, street.name) <= {MAX_EDITS})"""
    keyed_mentions = with_match_keys(partial, by_code=True).unionByName(missing_code)
    matched = balanced_join(keyed_mentions, street_lookup, ["strength", "clue"])

    # An unmatched mention with a code or name is treated as a separate street.
    fallback_street = (
        "struct(if(name IS NULL, upper(code_commune), commune) AS commune, code, name)"
    )
    fallbacks = partial.selectExpr(
        "*",
        f"if(commune IS NULL OR coalesce(code, name) IS NULL, NULL, {fallback_street}) AS street",
        "'nothing' AS matched_by",
        f"{len(match_rules)} AS strength",
    )
    candidates = (
        matched.filter(no_conflict).select(*fallbacks.columns).unionByName(fallbacks)
    )
    return dedup_keep_first(candidates, MENTION_COLUMNS, ["strength"]).drop("strength")


def _impute_house_numbers(mentions: DataFrame) -> DataFrame:
    join_key = ["site", "street"]
    unique_house_expr = "if(min(house) = max(house), min(house), NULL) AS house"
    numbered = mentions.filter("house IS NOT NULL")
    unnumbered = mentions.filter("house IS NULL")
    houses = (
        numbered.groupBy(*join_key)
        .agg(F.expr(unique_house_expr))
        .filter("house IS NOT NULL")
    )
    return numbered.unionByName(
        lookup_left(unnumbered.drop("house"), houses, join_key, ["house"])
    )
