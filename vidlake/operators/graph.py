"""Knowledge-graph enrichment as joins over triples tables.

Graph patterns become DataFrame operations: a triple pattern is a filter on
the predicate, a shared variable an equi-join, an optional pattern a left
join with its filter inside the right side, a path alternative ``isin`` and
a remote endpoint a join to the table of an external dump. Triples are
filtered by predicate before any join, so each join only shuffles the
triples of the predicates it needs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Namespaces and terms of the graph vocabulary.
LOCAL = "http://data.example.org/yt/"
ENTITY = "http://kb.example.org/entity/"
PROP = "http://kb.example.org/prop/direct/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
SCHEMA_NAME = "http://schema.org/name"
SCHEMA_DESCRIPTION = "http://schema.org/description"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"
XSD_DATE = "http://www.w3.org/2001/XMLSchema#date"

# Classes of the four local entities.
CHANNEL_CLASS = ENTITY + "Q17558136"
CATEGORY_CLASS = ENTITY + "Q6421128"
VIDEO_CLASS = ENTITY + "Q63412991"
COMMENT_CLASS = ENTITY + "Q25345994"

CREATOR_PROPS = (PROP + "P170", PROP + "P175", PROP + "P371")
CITIZENSHIP = PROP + "P27"
PLACE_PROPS = (PROP + "P17", PROP + "P495", PROP + "P159")
CONTINENT = PROP + "P30"
BIRTH = PROP + "P569"
UNIVERSITY = PROP + "P69"
HANDLE = PROP + "P2002"

# Default continent groups: one Europe entity, two America entities.
CONTINENT_GROUPS = {ENTITY + "Q9100001": "Europe", ENTITY + "Q9100002": "America", ENTITY + "Q9100003": "America"}

IRI, STRING, INTEGER, DATE = "iri", "string", "integer", "date"


# ------------------------------------------------------------ building

def _object(value: Column, kind: str) -> tuple[Column, Column, Column]:
    if kind == IRI:
        return value, F.lit(True), F.lit(None).cast("string")
    if kind == INTEGER:
        return value.cast("string"), F.lit(False), F.lit(XSD_INTEGER)
    if kind == DATE:
        return F.date_format(value, "yyyy-MM-dd"), F.lit(False), F.lit(XSD_DATE)
    return value.cast("string"), F.lit(False), F.lit(None).cast("string")


def to_triples(df: DataFrame, graph: str, subject: Column, rdf_class: str,
               mapping: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Rows to a set of typed triples: one type triple plus one per non-empty mapped cell."""
    entries = [F.struct(F.lit(RDF_TYPE).alias("p"), F.lit(rdf_class).alias("o"), F.lit(True).alias("o_is_iri"),
                        F.lit(None).cast("string").alias("datatype"))]
    for predicate, value, kind in mapping:
        o, is_iri, dt = _object(value, kind)
        entries.append(F.struct(F.lit(predicate).alias("p"), o.alias("o"), is_iri.alias("o_is_iri"),
                                dt.alias("datatype")))
    out = df.select(subject.alias("s"), F.explode(F.array(*entries)).alias("t")).select(
        F.lit(graph).alias("graph"), "s", "t.p", "t.o", "t.o_is_iri", "t.datatype",
        F.lit(None).cast("string").alias("lang"))
    return out.filter(F.col("o").isNotNull() & (F.col("o") != ""))


def _local(kind: str, c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(f"{LOCAL}{kind}_"), c))


def channel_triples(channels: DataFrame) -> DataFrame:
    return to_triples(channels, "channel", _local("channel", F.col("id")), CHANNEL_CLASS, [
        (SCHEMA_NAME, F.col("name"), STRING), (PROP + "P2397", F.col("id"), STRING),
        (PROP + "P3744", F.col("subscriber_count"), INTEGER), (PROP + "P407", F.col("language"), STRING),
        (PROP + "P910", F.col("category_link"), STRING)])


def category_triples(categories: DataFrame) -> DataFrame:
    return to_triples(categories, "category", _local("category", F.col("id")), CATEGORY_CLASS, [
        (PROP + "P1476", F.col("title"), STRING)])


def video_triples(videos: DataFrame) -> DataFrame:
    return to_triples(videos, "video", _local("video", F.col("id")), VIDEO_CLASS, [
        (PROP + "P1476", F.col("title_raw"), STRING), (PROP + "P123", _local("channel", F.col("id_channel")), IRI),
        (PROP + "P910", _local("category", F.col("id_category")), IRI),
        (PROP + "P5436", F.col("view_count"), INTEGER), (PROP + "P10649", F.col("like_count"), INTEGER),
        (PROP + "P10651", F.col("comment_count"), INTEGER)])


def comment_triples(comments: DataFrame) -> DataFrame:
    return to_triples(comments, "comment", _local("comment", F.col("id")), COMMENT_CLASS, [
        (PROP + "P577", F.col("published_at"), DATE), (PROP + "P10649", F.col("like_count"), INTEGER),
        (PROP + "P1433", _local("video", F.col("id_video")), IRI), (PROP + "P1476", F.col("text"), STRING)])


def build_triples(channels: DataFrame, categories: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """The four loaded tables as one set of triples, one named graph per entity.

    The tables hold one row per id, so no triple can come twice and nothing is shuffled.
    """
    return (channel_triples(channels).unionByName(category_triples(categories)).unionByName(video_triples(videos))
            .unionByName(comment_triples(comments)))


# ------------------------------------------------------------ patterns

def pattern(g: DataFrame, predicate: str | Sequence[str], s: str = "s", o: str = "o") -> DataFrame:
    """Pairs ``(s, o)`` of the triples with the given predicate(s)."""
    preds = [predicate] if isinstance(predicate, str) else list(predicate)
    cond = F.col("p") == preds[0] if len(preds) == 1 else F.col("p").isin(preds)
    return g.filter(cond).select(F.col("s").alias(s), F.col("o").alias(o)).distinct()


def typed(g: DataFrame, rdf_class: str, name: str) -> DataFrame:
    return g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == rdf_class)).select(F.col("s").alias(name)).distinct()


def english_labels(x: DataFrame, s: str = "s", o: str = "label") -> DataFrame:
    return (x.filter((F.col("p") == RDFS_LABEL) & (F.lower(F.col("lang")) == "en"))
            .select(F.col("s").alias(s), F.col("o").alias(o)).distinct())


def channel_entity_links(local: DataFrame, prefix: str | None = ENTITY) -> DataFrame:
    """``(channel, channel_name, entity)`` for each ``owl:sameAs`` link of a typed channel."""
    links = pattern(local, OWL_SAME_AS, "channel", "entity")
    if prefix is not None:
        links = links.filter(F.col("entity").startswith(prefix))
    links = links.join(typed(local, CHANNEL_CLASS, "channel"), "channel", "left_semi")
    names = pattern(local, SCHEMA_NAME, "channel", "channel_name")
    return links.join(names, "channel", "left").select("channel", "channel_name", "entity").distinct()


# ------------------------------------------------------------ local graph queries

def _video_facts(g: DataFrame) -> DataFrame:
    return typed(g, VIDEO_CLASS, "video")


def top_commented_videos(g: DataFrame, n: int = 20) -> DataFrame:
    v = (_video_facts(g)
         .join(pattern(g, PROP + "P10651", "video", "c").select("video", F.col("c").try_cast("bigint").alias("comments")),
               "video")
         .join(pattern(g, PROP + "P1476", "video", "title"), "video")
         .join(pattern(g, PROP + "P123", "video", "channel"), "video")
         .join(pattern(g, SCHEMA_NAME, "channel", "channel_name"), "channel")
         .select("video", "title", "comments", "channel_name").distinct())
    order = [F.desc("comments"), F.asc("video"), F.asc("title"), F.asc("channel_name")]
    best = v.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "video", "title", "comments", "channel_name")


def videos_per_channel(g: DataFrame, n: int = 10) -> DataFrame:
    v = (_video_facts(g).join(pattern(g, PROP + "P123", "video", "channel"), "video")
         .join(pattern(g, SCHEMA_NAME, "channel", "channel_name"), "channel"))
    counts = v.groupBy("channel_name").agg(F.countDistinct("video").alias("videos"))
    order = [F.desc("videos"), F.asc("channel_name")]
    best = counts.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "channel_name", "videos")


def top_video_per_channel_category(g: DataFrame) -> DataFrame:
    """Each channel's most viewed videos per named category, ties kept."""
    v = (_video_facts(g).join(pattern(g, PROP + "P123", "video", "channel"), "video")
         .join(pattern(g, PROP + "P910", "video", "category"), "video")
         .join(pattern(g, PROP + "P5436", "video", "v").select("video", F.col("v").try_cast("bigint").alias("views")),
               "video")
         .filter(F.col("views").isNotNull()))
    maxes = v.groupBy("channel", "category").agg(F.max("views").alias("views"))
    top = v.join(maxes, ["channel", "category", "views"])
    return (top.join(pattern(g, PROP + "P1476", "video", "title"), "video")
            .join(pattern(g, PROP + "P1476", "category", "category_name"), "category")
            .join(pattern(g, SCHEMA_NAME, "channel", "channel_name"), "channel")
            .select("channel", "category", "video", "title", "category_name", "channel_name", "views").distinct())


# ------------------------------------------------------------ external graph queries

def linked_properties(channel_graph: DataFrame, external: DataFrame) -> DataFrame:
    links = pattern(channel_graph, OWL_SAME_AS, "channel", "entity")
    props = external.select(F.col("s").alias("entity"), F.col("p").alias("predicate")).distinct()
    return links.join(props, "entity").select("channel", "entity", "predicate").distinct()


def linked_labels(links: DataFrame, external: DataFrame) -> DataFrame:
    labels = english_labels(external, "entity", "label")
    descs = (external.filter((F.col("p") == SCHEMA_DESCRIPTION) & (F.lower(F.col("lang")) == "en"))
             .select(F.col("s").alias("entity"), F.col("o").alias("description")).distinct())
    return (links.join(labels, "entity").join(descs, "entity")
            .select("channel", "channel_name", "entity", "label", "description").distinct())


def creator_nationality(links: DataFrame, external: DataFrame) -> DataFrame:
    """Person behind each named linked channel and their nationality, presenters first."""
    labels = english_labels(external)
    named = links.filter(F.col("channel_name").isNotNull())
    wd = labels.select(F.col("s").alias("entity"), F.col("label").alias("wd"))
    cit = (pattern(external, CITIZENSHIP, "entity", "country")
           .join(labels.select(F.col("s").alias("country"), F.col("label").alias("cit")), "country")
           .select("entity", "cit"))
    presenters = (pattern(external, list(CREATOR_PROPS), "entity", "person")
                  .join(labels.select(F.col("s").alias("person"), F.col("label").alias("pl")), "person"))
    pc = (pattern(external, CITIZENSHIP, "person", "country")
          .join(labels.select(F.col("s").alias("country"), F.col("label").alias("pc")), "country")
          .select("person", "pc"))
    presenters = presenters.join(pc, "person", "left").select("entity", "pl", "pc")
    rows = named.join(wd, "entity", "left").join(cit, "entity", "left").join(presenters, "entity", "left")
    return rows.select("channel", "channel_name", F.coalesce("pl", "wd").alias("person"),
                       F.coalesce("pc", "cit").alias("nationality")).distinct()


def link_countries(links: DataFrame, external: DataFrame) -> DataFrame:
    """``(channel, entity, country)``: presenters' citizenships, else (or also) the entity's own country.

    The entity's own citizenship, or failing that its places, count when it
    has no presenter or one of its presenters has no citizenship.
    """
    creators = pattern(external, list(CREATOR_PROPS), "entity", "person")
    citizen = pattern(external, CITIZENSHIP, "person", "country")
    presenter_countries = creators.join(citizen, "person").select("entity", "country")
    has_cit = citizen.select("person").distinct().withColumn("has", F.lit(True))
    creator_flags = creators.join(has_cit, "person", "left").groupBy("entity").agg(
        F.bool_and(F.col("has").isNotNull()).alias("all_have"))
    own_cit = pattern(external, CITIZENSHIP, "entity", "country")
    own_place = pattern(external, list(PLACE_PROPS), "entity", "country").join(
        own_cit.select("entity").distinct(), "entity", "left_anti")
    own = own_cit.unionByName(own_place)
    own_needed = own.join(creator_flags.filter(F.col("all_have")), "entity", "left_anti")
    countries = presenter_countries.unionByName(own_needed).distinct()
    return links.select("channel", "entity").distinct().join(countries, "entity")


def _groups_table(spark, groups: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(list(groups.items()), "continent string, continent_group string")


def channel_groups(links: DataFrame, external: DataFrame, groups: Mapping[str, str] = CONTINENT_GROUPS) -> DataFrame:
    """Distinct ``(channel, continent_group)`` of each linked channel's final countries."""
    continents = pattern(external, CONTINENT, "country", "continent")
    # The group mapping is a short parameter list, so broadcasting it is bounded.
    g = F.broadcast(_groups_table(external.sparkSession, groups))
    return (link_countries(links, external).join(continents, "country").join(g, "continent")
            .select("channel", "continent_group").distinct())


def subscribers_by_continent(links: DataFrame, local: DataFrame, external: DataFrame,
                             groups: Mapping[str, str] = CONTINENT_GROUPS) -> DataFrame:
    subs = (pattern(local, PROP + "P3744", "channel", "v")
            .groupBy("channel").agg(F.max(F.col("v").try_cast("bigint")).alias("subscribers")))
    cg = channel_groups(links, external, groups).join(subs, "channel")
    return cg.groupBy("continent_group").agg(F.countDistinct("channel").alias("num_channels"),
                                             F.sum("subscribers").cast("bigint").alias("total_subscribers"))


def top_video_by_category_continent(local: DataFrame, links: DataFrame, external: DataFrame,
                                    groups: Mapping[str, str] = CONTINENT_GROUPS,
                                    exclude: Sequence[str] = ()) -> DataFrame:
    stage1 = top_video_per_channel_category(local).join(links.select("channel").distinct(), "channel", "left_semi")
    if exclude:
        stage1 = stage1.filter(~F.col("channel_name").isin(list(exclude)))
    rows = stage1.join(channel_groups(links, external, groups), "channel")
    w = Window.partitionBy("continent_group", "category_name").orderBy(
        F.desc("views"), F.asc("title"), F.asc("channel_name"))
    best = rows.withColumn("k", F.row_number().over(w)).filter(F.col("k") == 1)
    return best.select("continent_group", "category_name", "title", "channel_name", "views")


def like_view_ratio_by_birth(links: DataFrame, local: DataFrame, external: DataFrame) -> DataFrame:
    named = links.filter(F.col("channel_name").isNotNull())
    vids = pattern(local, PROP + "P123", "video", "channel")
    views = pattern(local, PROP + "P5436", "video", "v").select("video", F.col("v").try_cast("bigint").alias("views"))
    likes = pattern(local, PROP + "P10649", "video", "l").select("video", F.col("l").try_cast("bigint").alias("likes"))
    per_channel = (vids.join(views, "video", "left").join(likes, "video", "left").groupBy("channel")
                   .agg(F.max("views").alias("max_views"), F.max("likes").alias("max_likes")))
    birth = pattern(external, BIRTH, "entity", "b").select(
        "entity", F.try_to_date(F.substring_index("b", "T", 1), "yyyy-MM-dd").alias("birth_date"))
    birth = birth.filter(F.col("birth_date").isNotNull())
    rows = named.join(per_channel, "channel").join(birth, "entity")
    return rows.select("channel", "channel_name", "entity", "birth_date", "max_views", "max_likes",
                       F.try_divide(F.col("max_likes").cast("double"), F.col("max_views")).alias("ratio")).distinct()


def _holders(links: DataFrame, external: DataFrame) -> DataFrame:
    creators = pattern(external, list(CREATOR_PROPS), "entity", "holder")
    own = links.select("channel", "channel_name", "entity", F.col("entity").alias("holder"))
    return own.unionByName(links.join(creators, "entity").select("channel", "channel_name", "entity", "holder"))


def creator_attribute(links: DataFrame, external: DataFrame, predicate: str, out: str,
                      labelled: bool) -> DataFrame:
    """Values of ``predicate`` held by each linked entity or its creators, with the holder's English name.

    With ``labelled`` the value is an entity that must have an English label,
    which is returned instead of the entity; otherwise the literal is kept.
    """
    labels = english_labels(external)
    values = pattern(external, predicate, "holder", "value")
    if labelled:
        values = values.join(labels.select(F.col("s").alias("value"), F.col("label").alias(out)), "value")
    else:
        values = values.withColumnRenamed("value", out)
    rows = _holders(links, external).join(values, "holder").join(
        labels.select(F.col("s").alias("holder"), F.col("label").alias("person")), "holder", "left")
    return rows.select("channel", "channel_name", "person", out).distinct()


# ------------------------------------------------------------ matching by name

@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    """Letters and decimal digits only, without accents, in lower case; null when none are left."""
    fold = lambda t: "".join(c for c in "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M").lower()
                             if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None
    return texts.map(fold, na_action="ignore")


def match_channels(channels: DataFrame, links: DataFrame, external: DataFrame) -> DataFrame:
    """External entities that channels stand for: by name, by handle, or as declared by a link.

    One row per channel id and entity for which any of the three holds, with the
    number of entities that the channel matches by name or handle, and of channels
    that match the entity so. Each distinct text is folded once.
    """
    entities = external.where(F.col("s").startswith(ENTITY))
    named = entities.where(F.col("p").isin(RDFS_LABEL, PROP + "P2002") & ~F.col("o_is_iri")).select(
        F.col("s").alias("entity"), F.when(F.col("p") == RDFS_LABEL, "name").otherwise("handle").alias("by"), F.col("o").alias("text"))
    own = channels.select("id", F.explode(F.array(F.struct(F.lit("name").alias("by"), F.col("name").alias("text")),
                                                  F.struct(F.lit("handle").alias("by"), F.col("category_link").alias("text")))).alias("t")).select("id", "t.by", "t.text")
    folded = lambda rows: rows.join(rows.select("text").distinct().withColumn("key", _folded("text")), "text").where(F.col("key").isNotNull()).drop("text").distinct()
    alike = folded(own).join(folded(named), ["by", "key"]).select("id", "entity", "by")
    declared = (links.select(F.substring_index("channel", f"{LOCAL}channel_", -1).alias("id"), "entity", F.lit("declared").alias("by"))
                .join(entities.select(F.col("s").alias("entity")).distinct(), "entity", "left_semi"))
    holds = lambda by: F.bool_or(F.col("by") == by)
    rows = alike.unionByName(declared).groupBy("id", "entity").agg(holds("name").alias("by_name"), holds("handle").alias("by_handle"), holds("declared").alias("declared"))
    matched = rows.where(F.col("by_name") | F.col("by_handle"))
    per_channel, per_entity = (matched.groupBy(by).agg(F.count("*").alias(name)) for by, name in (("id", "entities"), ("entity", "channels")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return rows.join(per_channel, "id", "left").join(per_entity, "entity", "left").select("id", "entity", "by_name", "by_handle", "declared", number("entities"), number("channels"))
