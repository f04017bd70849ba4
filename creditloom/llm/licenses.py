"""License detection using sparse TF-IDF cosine similarity and directory inheritance. Built-in functions only.

A *notice* is an entire license file, or any comment block, paragraph, line or sentence that contains a
licensing keyword. Notices are deduplicated before they are matched against the templates. A file without
a recognized notice inherits the license of the nearest ancestor folder that has a license file.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.documents import DOC_KEY, select_with_doc_key, text_or_empty
from creditloom.llm.license_texts import ALL_RIGHTS_RESERVED, build_default_templates
from creditloom.operators.sizing import broadcast_if_small
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch

UNKNOWN_LICENSE = "NOASSERTION"
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"
# Paragraph, line and sentence delimiters.
_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|\.\s")
_TOKEN_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, *, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the license of each ``(doc_id, path, text)`` row.

    Returns ``doc_id``, ``path``, ``license``, ``similarity`` and ``inherited_from``.

    ``templates`` has any number of ``(license, text)`` rows per license. The most similar notice is used,
    except that a license grant takes precedence over "all rights reserved". Ties are broken by license name.
    A license file that matches no template is ``NOASSERTION`` and overrides licenses in ancestor folders.

    ``inherited_from`` is the path of the inherited license file, or null if the file has its own license.
    If no license applies, the last three columns are null. A file with null or empty text can only inherit
    a license, and a file with a null path cannot inherit one. Duplicate rows get the same result.
    """
    spark = files.sparkSession
    scratch = Scratch(spark, "licenses")
    scanned = scratch.keep(_with_notices(files))
    file_notices = scanned.select(
        "file", F.explode("notices").alias("text")
    ).withColumn("notice", F.xxhash64("text"))
    notices = file_notices.select("notice", "text").distinct()
    templates = build_default_templates(spark) if templates is None else templates
    matches = scratch.keep(
        match_templates(notices, templates, scratch).filter(
            F.col("similarity") >= min_similarity
        )
    )
    match_priority = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -F.col("similarity"), "license"
    )
    best_matches = (
        join_parents(
            file_notices.drop("text"),
            [matches],
            ["notice"],
            spread_by="file",
            how="inner",
        )
        .groupBy("file")
        .agg(F.min_by(F.struct("license", "similarity"), match_priority).alias("own"))
    )
    unknown_match = F.struct(
        F.lit(UNKNOWN_LICENSE).alias("license"), F.lit(0.0).alias("similarity")
    )
    classified = scratch.keep(
        scanned.drop("notices")
        .join(best_matches, "file", "left")
        .withColumn(
            "own", F.coalesce("own", F.when(F.col("is_license_file"), unknown_match))
        )
    )
    license_files = classified.filter("is_license_file").select(
        "folder", "own.*", "file.path"
    )
    folder_licenses = license_files.groupBy("folder").agg(
        F.min_by(
            F.struct("license", "similarity", "path"), F.struct(match_priority, "path")
        ).alias("above")
    )
    inherited = scratch.keep(
        _resolve_inherited_licenses(
            scratch.keep(classified.select("folder").dropna().distinct()),
            folder_licenses,
        )
    )
    return join_parents(classified, [inherited], ["folder"], spread_by="file").select(
        f"file.{DOC_KEY}.doc_id",
        "file.path",
        F.coalesce("own.license", "above.license").alias("license"),
        F.coalesce("own.similarity", "above.similarity").alias("similarity"),
        F.when(F.isnull("own"), F.col("above.path")).alias("inherited_from"),
    )


def match_templates(
    notices: DataFrame, templates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``license`` and cosine ``similarity`` of the closest template for each ``(notice, text)``.

    Terms are unigrams and bigrams of words and version numbers. IDF is computed over the template licenses
    so that results do not depend on the corpus. Out-of-vocabulary terms get the highest IDF.
    """
    templates = templates.select("license", "text").dropna().distinct()
    num_licenses = templates.select("license").distinct().count()

    def tf_idf(licenses_with_term: Column) -> Column:
        return (1 + F.log("count")) * (
            1 + F.log((1 + num_licenses) / (1 + licenses_with_term))
        )

    def l2_normalize(*vector_keys: str) -> Column:
        return F.col("weight") / F.sqrt(
            F.sum(F.col("weight") ** 2).over(Window.partitionBy(*vector_keys))
        )

    postings = scratch.keep(
        _count_terms(
            templates.withColumn("template", F.xxhash64("text")), "license", "template"
        )
        .withColumn(
            "licenses",
            F.size(F.collect_set("license").over(Window.partitionBy("term"))),
        )
        .withColumn("weight", tf_idf(F.col("licenses")))
        .withColumn("template_weight", l2_normalize("license", "template"))
        .groupBy("term", "licenses")
        .agg(
            F.collect_list(F.struct("license", "template", "template_weight")).alias(
                "postings"
            )
        )
    )
    # Round so that floating-point error from the summation order does not decide ties.
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9)
    return (
        _count_terms(notices.repartition("notice"), "notice")
        .join(broadcast_if_small(postings.drop("postings")), "term", "left")
        .withColumn("weight", tf_idf(F.coalesce("licenses", F.lit(0))))
        .withColumn("weight", l2_normalize("notice"))
        .join(broadcast_if_small(postings.drop("licenses")), "term")
        .select("notice", "weight", F.inline("postings"))
        .groupBy("notice", "license", "template")
        .agg(cosine.alias("similarity"))
        .groupBy("notice")
        .agg(
            F.min_by("license", F.struct(-F.col("similarity"), "license")).alias(
                "license"
            ),
            F.max("similarity").alias("similarity"),
        )
    )


def _with_notices(files: DataFrame) -> DataFrame:
    """Extract each file's ``notices``, along with its ``file`` key, ``folder`` and ``is_license_file`` flag."""

    def has_license_keyword(lowercase_text: Column) -> Column:
        return reduce(
            or_, (lowercase_text.contains(keyword) for keyword in LICENSE_KEYWORDS)
        )

    text, path = F.col("text"), F.col("path")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    passages = F.concat(
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
        *(F.split(text, pattern) for pattern in _SPLIT_PATTERNS),
    )
    license_passages = F.when(
        has_license_keyword(text), F.filter(passages, has_license_keyword)
    ).otherwise(F.array())
    return select_with_doc_key(
        files, path.cast("string").alias("path"), F.lower(text_or_empty()).alias("text")
    ).select(
        F.struct(DOC_KEY, path).alias("file"),
        F.regexp_extract(path, "(?s)^.*/", 0).alias("folder"),
        is_license_file.alias("is_license_file"),
        F.array_union(
            license_passages,
            F.when(is_license_file, F.array(text)).otherwise(F.array()),
        ).alias("notices"),
    )


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    return (
        texts.select(
            *keys,
            F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0).alias(
                "token"
            ),
        )
        .withColumn("next", F.slice("token", 2, F.size("token")))
        .select(*keys, F.inline(F.arrays_zip("token", "next")))
        .select(
            *keys,
            F.explode(F.array("token", F.concat("token", F.lit(" "), "next"))).alias(
                "term"
            ),
        )
        .filter(F.col("term").isNotNull())
        .groupBy(*keys, "term")
        .count()
    )


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return each folder's license, falling back to its nearest ancestor's. Folders end in '/'; the root is ''."""
    ancestors = F.expr(
        """transform(sequence(0, regexp_count(folder, '/')),
                     depth -> if(depth = 0, '', substring_index(folder, '/', depth) || '/'))"""
    )
    folder_ancestors = folders.withColumn("ancestor", F.explode(ancestors))
    folder_licenses = folder_licenses.withColumnRenamed("folder", "ancestor")
    ancestor_licenses = join_parents(
        folder_ancestors,
        [folder_licenses],
        ["ancestor"],
        spread_by="folder",
        how="inner",
    )
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("above", F.length("ancestor")).alias("above")
    )
