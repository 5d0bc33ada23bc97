"""Clinical quality improvement measures: 35 data-quality measures, 12 gated rates, publication.

Every count is of distinct mothers or babies per merged provider, over record rows of
a look-back window of months from providers that submitted in the reporting month.

Plan shape. A measure is a spec: its window, the record table it counts, the unit it
counts and two Boolean columns (in denominator, in numerator). All specs that share
a window and table are evaluated over one fact frame in one aggregation: the frame
is reduced to one row per (provider, unit) with the max of each flag (a shuffle on a
key that includes the unit id, so a hot provider spreads over every task), then
summed per provider. Lookups that decide flags (singleton labours, booking history,
labour activities) are first aggregated to one row per join key, so no join
multiplies record rows. The provider header and expected volumes are per-provider
tables (hundreds of rows) and are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions import codes
from natalstat.functions.periods import Period, lookback_window, resolve_period
from natalstat.functions.rounding import format_number, rate, round5, round5_or_zero
from natalstat.operators import derivations as smoking
from natalstat.operators import organisations as orgs
from natalstat.operators.gates import FAIL, PASS, Bounds, ratio_3dp, threshold_pass_columns
from natalstat.operators.publish import NATIONAL, PROVIDER
from natalstat.operators.rollups import add_up, parents
from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import latest_submissions
from natalstat.plans.common import code_int
from natalstat.plans.organisations import expected_volume
from natalstat.sources.tables import Sources

MOTHER, BABY = "Person_ID_Mother", "Person_ID_Baby"
REGISTRABLE = ("01", "02", "03", "04")
EXPECTED = "expected"  # denominator taken from the expected delivery volume
ONE = "one"  # 1/0 flag measures: numerator 1 if any row, denominator 1 if submitted in the window's last month
ONE_NOW = "one_now"  # the same, denominator 1 if submitted in the reporting month


@dataclass(frozen=True)
class Spec:
    """One measure: window ``(back, length)``, fact frame, unit and flag builders."""

    name: str
    back: int
    length: int
    frame: str
    unit: str
    numerator: Callable[[], Column]
    denominator: Callable[[], Column] | str | None = None
    bounds: Bounds | None = None


def _c(name):
    return F.col(name)


def _reg():
    return F.trim(_c("PregOutcome")).isin(*REGISTRABLE)


def _method():
    return code_int("DeliveryMethodCode")


def _gest():
    return _c("GestationLengthBirth")


def _single():
    return F.coalesce(_c("_singleton"), F.lit(False))


def _known_smoking(col: str):
    return _c(col).isin(smoking.SMOKER, smoking.NON_SMOKER)


def _true():
    return F.lit(True)


def _hist(col: str):
    return _c(col).between(0, 20) | _c(col).isNull()


def dq_specs() -> list[Spec]:
    """The 35 data-quality measures with their windows and pass ranges."""
    b = Bounds
    return [
        Spec("CQIMDQ02", 1, 1, "births", MOTHER, _reg, EXPECTED, b(0.7)),
        Spec("CQIMDQ03", 0, 1, "bookings", MOTHER, _true, EXPECTED, b(0.5)),
        Spec("CQIMDQ04", 0, 1, "bookings", MOTHER, lambda: _known_smoking("smoking_status"), _true, b(0.7)),
        Spec("CQIMDQ05", 0, 1, "bookings", MOTHER, lambda: _c("smoking_status") == smoking.SMOKER,
             lambda: _known_smoking("smoking_status"), b(0.005, 0.5)),
        Spec("CQIMDQ06", 1, 1, "births_two_headers", MOTHER, lambda: _reg() & _known_smoking("delivery_status"), _reg, b(0.7)),
        Spec("CQIMDQ07", 1, 1, "births_two_headers", MOTHER, lambda: _reg() & (_c("delivery_status") == smoking.SMOKER),
             lambda: _reg() & _known_smoking("delivery_status"), b(0.005, 0.5)),
        Spec("CQIMDQ08", 0, 1, "births", BABY, lambda: _c("BabyFirstFeedIndCode").isin("01", "02", "03"), _true, b(0.7)),
        Spec("CQIMDQ09", 0, 1, "births", MOTHER, _true, EXPECTED, b(0.7)),
        Spec("CQIMDQ10", 3, 3, "births", MOTHER, _reg, EXPECTED, b(0.7)),
        Spec("CQIMDQ11", 3, 3, "births", MOTHER, lambda: _reg() & _c("_blood_loss_500"), _reg, b(None, 0.6)),
        Spec("CQIMDQ12", 3, 3, "births", MOTHER, lambda: _reg() & _c("_blood_loss_1500"), _reg, b(None, 0.2)),
        Spec("CQIMDQ13", 6, 6, "labour_activities", ONE, lambda: _c("ObsCode").isin(*codes.BLOOD_LOSS_DQ), ONE, b(1, 1)),
        Spec("CQIMDQ14", 2, 3, "births", MOTHER, _reg, EXPECTED, b(0.7)),
        Spec("CQIMDQ15", 2, 3, "births", BABY, lambda: _single() & _gest().between(154, 315), _single, b(0.7)),
        Spec("CQIMDQ16", 2, 3, "births", BABY, lambda: _single() & _gest().between(259, 315),
             lambda: _single() & _gest().between(154, 315), b(0.7)),
        Spec("CQIMDQ18", 2, 3, "births", BABY, lambda: _single() & _method().isin(0, 1, 2, 3, 4),
             lambda: _single() & _method().between(0, 9), b(0.4, inclusive=False)),
        Spec("CQIMDQ20", 2, 3, "births", BABY, lambda: _tears_base() & _c("_severe_tear"), _tears_base, b(None, 0.1)),
        Spec("CQIMDQ21", 6, 6, "labour_activities", ONE, lambda: _c("GenitalTractTraumaticLesion").isin(*codes.SEVERE_TEARS), ONE_NOW, b(1, 1)),
        Spec("CQIMDQ22", 0, 1, "births", BABY, lambda: _single() & _gest().between(154, 315), _single, b(0.7)),
        Spec("CQIMDQ23", 0, 1, "births", BABY, lambda: _single() & _gest().between(259, 315), _single, b(0.7)),
        Spec("CQIMDQ24", 2, 3, "births", BABY, lambda: _apgar_base() & _c("ApgarScore").between(0, 10), _apgar_base, b(0.7)),
        Spec("CQIMDQ25", 0, 1, "births", BABY, _presentation_known, _true, b(0.7)),
        Spec("CQIMDQ26", 2, 3, "births", BABY, lambda: _single() & _method().between(0, 9), _single, b(0.7)),
        Spec("CQIMDQ27", 2, 3, "bookings", MOTHER, lambda: _c("PreviousLiveBirths").between(0, 20) & _c("PreviousStillBirths").between(0, 20),
             _true, b(0.7)),
        Spec("CQIMDQ28", 2, 3, "bookings", MOTHER, lambda: (_c("PreviousLiveBirths") == 0) & (_c("PreviousStillBirths") == 0),
             lambda: _c("PreviousLiveBirths").between(0, 20) & _c("PreviousStillBirths").between(0, 20), b(0.2, 0.7)),
        Spec("CQIMDQ29", 0, 1, "births", BABY, lambda: _single() & _method().between(0, 9), _single, b(0.7)),
        Spec("CQIMDQ30", 2, 3, "births", MOTHER, _true, EXPECTED, b(0.7)),
        Spec("CQIMDQ31", 2, 3, "births", BABY, lambda: _gest().between(141, 315), _true, b(0.7)),
        Spec("CQIMDQ32", 2, 3, "births", BABY, lambda: _gest().between(259, 315), lambda: _gest().between(141, 315), b(0.7)),
        Spec("CQIMDQ33", 2, 3, "births", BABY, lambda: _method().between(0, 9), _true, b(0.7)),
        Spec("CQIMDQ34", 2, 3, "births", BABY, lambda: _method().isin(0, 1, 2, 3, 4), lambda: _method().between(0, 9), b(0.4, inclusive=False)),
        Spec("CQIMDQ36", 2, 3, "births", MOTHER, lambda: F.coalesce(_c("_history_valid"), F.lit(False)), _true, b(0.7)),
        Spec("CQIMDQ37", 2, 3, "births", MOTHER, lambda: F.coalesce(_c("_first_birth"), F.lit(False)),
             lambda: F.coalesce(_c("_history_valid"), F.lit(False)), b(0.2, 0.7)),
        Spec("CQIMDQ38", 2, 3, "births", BABY, _presentation_known, _true, b(0.7)),
        Spec("CQIMDQ39", 2, 3, "births", MOTHER, lambda: F.coalesce(_c("_onset_known"), F.lit(False)), _true, b(0.7)),
    ]


def _tears_base():
    return _reg() & _method().isin(0, 1, 2, 3, 4) & _gest().between(259, 315) & _single()


def _apgar_base():
    return _reg() & _gest().between(259, 315) & _single()


def _presentation_known():
    return _c("FetusPresentation").isin("01", "02", "03", "04", "XX")


def _term_cephalic():
    return (_c("FetusPresentation") == "01") & _gest().between(259, 315)


def _caesarean():
    return _method().isin(7, 8)


def intervention():
    """A labour activity that shows induction, episiotomy, anaesthesia or oxytocin."""
    return (
        _c("ProcedureCode").isin(*codes.INDUCTION_METHODS)
        | _c("GenitalTractTraumaticLesion").isin(*codes.EPISIOTOMY_LESIONS)
        | _c("LabourAnaesthesiaType").isin(*codes.ANAESTHESIA_TYPES)
        | (F.upper(F.trim(_c("OxytocinAdministeredInd"))) == "Y")
    )


def _flag(name: str):
    return F.coalesce(_c(name), F.lit(False))


@dataclass(frozen=True)
class Rate:
    """A gated rate: its spec, prerequisite DQ measures, DNS companion and scale."""

    spec: Spec
    prerequisites: tuple[str, ...]
    dns_measure: str | None
    per_thousand: bool


def rate_specs() -> list[Rate]:
    """The 12 clinical rates with their gates."""
    robson_gate = ("CQIMDQ30", "CQIMDQ31", "CQIMDQ32", "CQIMDQ33", "CQIMDQ34", "CQIMDQ36", "CQIMDQ37", "CQIMDQ38", "CQIMDQ39")
    def nullip():
        return _flag("_first_birth")

    def r1():
        return nullip() & _term_cephalic() & _flag("_robson1_onset")

    def r2():
        return nullip() & _term_cephalic() & _flag("_robson2_onset")

    def r5():
        return _flag("_previous_caesarean") & _term_cephalic() & _flag("_labour_in_window")

    def vbac_base():
        return _method().between(0, 9) & _gest().between(259, 315) & _single() & _flag("_vbac_history")

    def bwoi_base():
        return _method().isin(0, 1) & _gest().between(259, 315) & _reg() & (_c("FetusPresentation") == "01") & _single() & _flag("_booked")

    return [
        Rate(Spec("CQIMApgar", 2, 3, "births", BABY, lambda: _apgar_base() & _c("ApgarScore").between(0, 6),
                  lambda: _apgar_base() & _c("ApgarScore").between(0, 10)), ("CQIMDQ14", "CQIMDQ15", "CQIMDQ16", "CQIMDQ24"), "CQIMDQ14", True),
        Rate(Spec("CQIMBreastfeeding", 0, 1, "births", BABY, lambda: _c("BabyFirstFeedIndCode").isin("01", "02"),
                  lambda: _c("BabyFirstFeedIndCode").isin("01", "02", "03")), ("CQIMDQ08", "CQIMDQ09"), "CQIMDQ09", False),
        Rate(Spec("CQIMPPH", 3, 3, "births", MOTHER, lambda: _reg() & _flag("_pph_1500"), _reg),
             ("CQIMDQ10", "CQIMDQ11", "CQIMDQ12", "CQIMDQ13"), None, True),
        Rate(Spec("CQIMPreterm", 0, 1, "births", BABY, lambda: (_c("PregOutcome") == "01") & _single() & _gest().between(154, 258),
                  lambda: (_c("PregOutcome") == "01") & _single() & _gest().between(154, 315)), ("CQIMDQ09", "CQIMDQ22", "CQIMDQ23"), "CQIMDQ09", True),
        Rate(Spec("CQIMSmokingBooking", 0, 1, "bookings", MOTHER, lambda: _c("smoking_status") == smoking.SMOKER,
                  lambda: _c("smoking_status").isNotNull()), ("CQIMDQ03", "CQIMDQ04", "CQIMDQ05"), "CQIMDQ03", False),
        Rate(Spec("CQIMSmokingDelivery", 1, 1, "births_two_headers", MOTHER, lambda: _reg() & (_c("delivery_status") == smoking.SMOKER),
                  lambda: _reg() & _known_smoking("delivery_status")), ("CQIMDQ02", "CQIMDQ06", "CQIMDQ07"), "CQIMDQ02", False),
        Rate(Spec("CQIMTears", 2, 3, "births", MOTHER, lambda: _tears_base() & _flag("_severe_tear"), _tears_base),
             ("CQIMDQ14", "CQIMDQ15", "CQIMDQ16", "CQIMDQ18", "CQIMDQ20", "CQIMDQ21"), "CQIMDQ14", True),
        Rate(Spec("CQIMBWOI", 0, 1, "births", MOTHER, lambda: bwoi_base() & ~_flag("_intervention"), bwoi_base),
             ("CQIMDQ09", "CQIMDQ15", "CQIMDQ16", "CQIMDQ29", "CQIMDQ18", "CQIMDQ25"), "CQIMDQ09", False),
        Rate(Spec("CQIMVBAC", 2, 3, "births", MOTHER, lambda: vbac_base() & _method().isin(0, 1, 2, 3, 4), vbac_base),
             ("CQIMDQ14", "CQIMDQ15", "CQIMDQ16", "CQIMDQ26", "CQIMDQ18", "CQIMDQ27", "CQIMDQ28"), "CQIMDQ14", False),
        Rate(Spec("CQIMRobson01", 2, 3, "births", MOTHER, lambda: r1() & _caesarean(), r1), robson_gate, "CQIMDQ30", False),
        Rate(Spec("CQIMRobson02", 2, 3, "births", MOTHER, lambda: r2() & _caesarean(), r2), robson_gate, "CQIMDQ30", False),
        Rate(Spec("CQIMRobson05", 2, 3, "births", MOTHER, lambda: r5() & _caesarean(), r5), robson_gate, "CQIMDQ30", False),
    ]


# Labels of the rates as published, by rate spec name.
RATE_NAMES = {
    "CQIMApgar": "cqim_apgar_low",
    "CQIMBreastfeeding": "cqim_breastfeeding",
    "CQIMPPH": "cqim_postpartum_haemorrhage",
    "CQIMPreterm": "cqim_preterm_births",
    "CQIMSmokingBooking": "cqim_smoking_at_booking",
    "CQIMSmokingDelivery": "cqim_smoking_at_delivery",
    "CQIMTears": "cqim_severe_tears",
    "CQIMBWOI": "cqim_birth_without_intervention",
    "CQIMVBAC": "cqim_vbac",
    "CQIMRobson01": "cqim_robson_group1_caesarean",
    "CQIMRobson02": "cqim_robson_group2_caesarean",
    "CQIMRobson05": "cqim_robson_group5_caesarean",
}


# The (back, length) windows of the measures counted over births.
BIRTH_WINDOWS = ((0, 1), (1, 1), (2, 3), (3, 3))


def _suffix(w) -> str:
    return f"_{w.first.month_id}_{w.last.month_id}"


class Facts:
    """Builds and caches (per plan) the fact frames of one reporting month."""

    def __init__(
        self,
        src: Sources,
        rp: Period,
        baby_activities: DataFrame | None = None,
        windows: tuple[tuple[int, int], ...] = BIRTH_WINDOWS,
    ):
        self.src, self.rp = src, rp
        self.windows = windows
        self.baby_activities = src.baby_activities if baby_activities is None else baby_activities
        self._header = {}
        self._frames: dict[tuple, DataFrame] = {}
        self._delivery = None
        self._lookup_frames: dict[str, DataFrame] | None = None
        self._dq: dict[frozenset | None, DataFrame] = {}
        self._counts: DataFrame | None = None

    def count_all(self) -> None:
        """Count the DQ measures and the clinical rates together, each fact frame once, for every later reader."""
        from natalstat.session import checkpoint_dir

        if self._counts is None and checkpoint_dir(self.src.spark) is not None:
            self._counts = _count_specs(self, [*dq_specs(), *(r.spec for r in rate_specs())])

    def dq(self, names: frozenset | None = None) -> DataFrame:
        """The DQ measure counts (all, or only ``names``), computed once per month.

        Gates, DNS markers and the DQ rows all read them; they are a few dozen rows per
        provider, so they are checkpointed when a checkpoint folder is set, which saves
        recomputing the fact frames for each reader. A single rate needs only its
        prerequisite measures, so it asks for those alone.
        """
        if names not in self._dq:
            from natalstat.session import checkpoint_dir

            dq = dq_measure_counts(self, names)
            self._dq[names] = dq.checkpoint(eager=True) if checkpoint_dir(self.src.spark) is not None else dq
        return self._dq[names]

    def header(self, months: int = 1) -> DataFrame:
        """``OrgCodeProvider -> merged_provider`` for providers submitting in the last ``months`` months."""
        if months not in self._header:
            maps = [
                latest_submissions(self.src.submissions, self.src.org_links, self.rp.shift(-k)).select("OrgCodeProvider", "merged_provider")
                for k in range(months)
            ]
            out = maps[0]
            for m in maps[1:]:
                out = out.unionByName(m)
            self._header[months] = out.distinct()
        return self._header[months]

    def frame(self, kind: str, back: int, length: int) -> DataFrame:
        """The fact frame of one kind and window, built once per month.

        Measures sharing a window but counting different units (mothers, babies) read
        the same DataFrame, so its plan is analysed once and its scans can be reused.
        """
        key = (kind, back, length)
        if key not in self._frames:
            self._frames[key] = self._frame(kind, back, length)
        return self._frames[key]

    def delivery_status(self) -> DataFrame:
        """Smoking status at delivery per pregnancy (window independent, so built once)."""
        if self._delivery is None:
            self._delivery = smoking.smoking_at_delivery(self.src, self.rp).groupBy("UniqPregID").agg(
                F.max(F.when(F.col("smoking_status") == smoking.SMOKER, 2).when(F.col("smoking_status") == smoking.NON_SMOKER, 1).otherwise(0)).alias("_ds")
            ).select(
                "UniqPregID",
                F.when(F.col("_ds") == 2, smoking.SMOKER).when(F.col("_ds") == 1, smoking.NON_SMOKER).alias("delivery_status"),
            )
        return self._delivery

    def _frame(self, kind: str, back: int, length: int) -> DataFrame:
        w = lookback_window(self.rp, back, length)
        if kind in ("births", "births_two_headers") and (back, length) not in self.windows:
            raise ValueError(f"births window {(back, length)} is not one of {self.windows}")
        if kind == "births":
            return self._births(w, self.header(1))
        if kind == "births_two_headers":
            return self._births(w, self.header(2))
        if kind == "bookings":
            return self._bookings(w)
        if kind == "labour_activities":
            acts = self.src.months("labour_activities", w.first, w.last).where(
                F.col("ClinInterDateMother").between(F.lit(w.start), F.lit(w.end))
            )
            return acts.join(broadcast_small(self.header(1)), "OrgCodeProvider")
        raise ValueError(kind)

    def _bookings(self, w) -> DataFrame:
        if w.first == self.rp and w.last == self.rp:
            rows = smoking.smoking_at_booking(self.src, self.rp)
            rows = rows.join(
                self.src.month("bookings", self.rp).select("MSD101_ID", "PreviousLiveBirths", "PreviousStillBirths"), "MSD101_ID"
            )
        else:
            rows = self.src.months("bookings", w.first, w.last).withColumn("smoking_status", F.lit(None).cast("string"))
        rows = rows.where(F.col("AntenatalAppDate").between(F.lit(w.start), F.lit(w.end)))
        return rows.join(broadcast_small(self.header(1)), "OrgCodeProvider")

    def _lookups(self) -> dict[str, DataFrame]:
        """Per-pregnancy, per-mother and per-labour evidence for every births window at once.

        The windows of the births measures overlap (the month, the month before, and
        three-month runs), and several lookups read each pregnancy's whole history. So
        each lookup is aggregated once over the union of the windows, with one flag
        column per window where the flag depends on it, and checkpointed when a
        checkpoint folder is set; every window's frame then joins the same stored
        lookups instead of rescanning the history. All lookups are restricted to the
        pregnancies and mothers with a birth in the union before they are aggregated.
        """
        if self._lookup_frames is not None:
            return self._lookup_frames
        from natalstat.session import checkpoint_dir

        src, rp = self.src, self.rp
        windows = [lookback_window(rp, back, length) for back, length in self.windows]
        first, last = min(w.first for w in windows), max(w.last for w in windows)
        lo, hi = F.lit(first.start), F.lit(last.end)
        babies = src.months("babies", first, last).where(F.col("PersonBirthDateBaby").between(lo, hi))
        pregnancies = babies.select("UniqPregID").distinct()
        mothers = babies.select("Person_ID_Mother").distinct()

        def months_of(w) -> Column:
            return F.col("RPStartDate").between(F.lit(w.first.start), F.lit(w.last.start))

        def dated_in(w) -> Column:
            return F.col("ClinInterDateMother").between(F.lit(w.start), F.lit(w.end))

        labours = src.months("labours", first, last)
        singles = labours.groupBy("UniqPregID", "RPStartDate").agg(F.max(F.col("BirthsPerLabandDel") == 1).alias("_singleton"))
        onset = code_int("LabourOnsetMethod")
        caes, ons = F.col("CaesareanDate"), F.col("LabourOnsetDate")
        robson1 = (onset == 1) & ons.isNotNull() & (caes.isNull() | (caes > ons))
        robson2 = onset.isin(2, 3, 4, 5) | (caes.isNotNull() & ons.isNull())
        known = onset.isin(1, 2, 3, 4, 5)
        robson_labour = labours.groupBy("LabourDeliveryID", "UniqPregID").agg(
            *[
                agg
                for w in windows
                for agg in (
                    F.max(F.when(months_of(w), robson1)).alias(f"_robson1_onset{_suffix(w)}"),
                    F.max(F.when(months_of(w), robson2)).alias(f"_robson2_onset{_suffix(w)}"),
                    F.max(F.when(months_of(w), known)).alias(f"_onset_known{_suffix(w)}"),
                    F.max(months_of(w)).alias(f"_labour_in_window{_suffix(w)}"),
                )
            ]
        )
        history = src.up_to("bookings", rp).join(pregnancies, "UniqPregID", "left_semi")
        plb, psb, pcs = F.col("PreviousLiveBirths"), F.col("PreviousStillBirths"), F.col("PreviousCaesareanSections")
        any_known = plb.isNotNull() | psb.isNotNull() | pcs.isNotNull()
        by_record = history.groupBy("UniqPregID", "RecordNumber").agg(
            F.max(_hist("PreviousCaesareanSections") & _hist("PreviousLiveBirths") & _hist("PreviousStillBirths") & any_known).alias("_history_valid"),
            F.max(((pcs == 0) | pcs.isNull()) & ((plb == 0) | plb.isNull()) & ((psb == 0) | psb.isNull()) & any_known).alias("_first_birth"),
            F.max(pcs.between(1, 20)).alias("_previous_caesarean"),
        )
        vbac = ((plb == 1) | (psb == 1)) & (pcs == 1)
        by_provider = history.groupBy("UniqPregID", "OrgCodeProvider").agg(
            *[F.max(months_of(w) & vbac).alias(f"_vbac_history{_suffix(w)}") for w in windows],
            F.lit(True).alias("_booked"),
        )
        acts = src.up_to("labour_activities", rp)
        value = F.floor(F.col("ObsValue").try_cast("double"))
        incident = F.col("ProcedureCode").isin(*codes.HAEMORRHAGE_PROCEDURES) | F.col("FindingCode").isin(*codes.HAEMORRHAGE_FINDINGS)
        dq_loss = F.col("ObsCode").isin(*codes.BLOOD_LOSS_DQ)
        loss_500, loss_1500 = (dq_loss & (value >= 500)) | incident, (dq_loss & (value >= 1500)) | incident
        by_mother = acts.where(F.col("ClinInterDateMother").between(lo, hi)).join(mothers, "Person_ID_Mother", "left_semi").groupBy(
            "Person_ID_Mother"
        ).agg(
            *[
                agg
                for w in windows
                for agg in (
                    F.max(F.when(dated_in(w), loss_500)).alias(f"_blood_loss_500{_suffix(w)}"),
                    F.max(F.when(dated_in(w), loss_1500)).alias(f"_blood_loss_1500{_suffix(w)}"),
                )
            ]
        )
        union_acts = acts.where(F.col("RPStartDate").between(F.lit(first.start), F.lit(last.start)))
        pph_flag = F.col("ObsCode").isin(*codes.BLOOD_LOSS_RATE) & (value >= 1500)
        pph = union_acts.where(F.col("ClinInterDateMother").between(lo, hi)).groupBy("UniqPregID", "Person_ID_Mother", "OrgCodeProvider").agg(
            *[F.max(F.when(months_of(w) & dated_in(w), pph_flag)).alias(f"_pph_1500{_suffix(w)}") for w in windows]
        )
        tears = union_acts.groupBy("Person_ID_Mother", "RPStartDate").agg(
            F.max(F.col("GenitalTractTraumaticLesion").isin(*codes.SEVERE_TEARS)).alias("_severe_tear")
        )
        intervened = intervention()
        interventions = union_acts.groupBy("UniqPregID").agg(
            *[F.max(F.when(months_of(w), intervened)).alias(f"_intervention{_suffix(w)}") for w in windows]
        )
        frames = {
            "singles": singles, "robson_labour": robson_labour, "by_record": by_record, "by_provider": by_provider,
            "by_mother": by_mother, "pph": pph, "tears": tears, "intervention": interventions, "delivery": self.delivery_status(),
        }
        if len(windows) > 1 and checkpoint_dir(src.spark) is not None:
            # Each window's frame is counted in a plan of its own, so only stored copies are shared.
            frames = {name: df.checkpoint(eager=True) for name, df in frames.items()}
        self._lookup_frames = frames
        return frames

    def _births(self, w, header: DataFrame) -> DataFrame:
        src, lo, hi = self.src, F.lit(w.start), F.lit(w.end)
        babies = src.months("babies", w.first, w.last).where(F.col("PersonBirthDateBaby").between(lo, hi))
        b = babies.join(broadcast_small(header), "OrgCodeProvider")
        look = self._lookups()
        sfx = _suffix(w)

        def pick(name: str, keys: list[str], columns: list[str]) -> DataFrame:
            return look[name].select(*keys, *[F.col(f"{c}{sfx}").alias(c) for c in columns])

        robson_labour = pick("robson_labour", ["LabourDeliveryID", "UniqPregID"], ["_robson1_onset", "_robson2_onset", "_onset_known", "_labour_in_window"])
        by_provider = look["by_provider"].select("UniqPregID", "OrgCodeProvider", F.col(f"_vbac_history{sfx}").alias("_vbac_history"), "_booked")
        by_mother = pick("by_mother", ["Person_ID_Mother"], ["_blood_loss_500", "_blood_loss_1500"])
        pph = pick("pph", ["UniqPregID", "Person_ID_Mother", "OrgCodeProvider"], ["_pph_1500"])
        intervention = pick("intervention", ["UniqPregID"], ["_intervention"])
        out = (
            b.join(look["singles"], ["UniqPregID", "RPStartDate"], "left")
            .join(robson_labour, ["LabourDeliveryID", "UniqPregID"], "left")
            .join(look["by_record"], ["UniqPregID", "RecordNumber"], "left")
            .join(by_provider, ["UniqPregID", "OrgCodeProvider"], "left")
            .join(by_mother, "Person_ID_Mother", "left")
            .join(pph, ["UniqPregID", "Person_ID_Mother", "OrgCodeProvider"], "left")
            .join(look["tears"], ["Person_ID_Mother", "RPStartDate"], "left")
            .join(intervention, "UniqPregID", "left")
            .join(look["delivery"], "UniqPregID", "left")
        )
        return out.join(self._apgar(w), ["UniqPregID", "RPStartDate"], "left")

    def _apgar(self, w) -> DataFrame:
        """Highest five-minute Apgar score per pregnancy and month."""
        acts = self.baby_activities.where(
            (F.col("MasterSnomedCTObsCode") == "169909004")
            & F.col("RPStartDate").between(F.lit(w.first.start), F.lit(w.last.start))
        )
        return acts.groupBy("UniqPregID", "RPStartDate").agg(F.max(F.col("ApgarScore").try_cast("double")).alias("ApgarScore"))


def count_units(rows: DataFrame, specs: list[Spec], keys: list[str], within: Callable[[Spec], Column] | None = None) -> DataFrame:
    """``keys, Indicator, numerator, denominator``: distinct units of each measure among ``rows``, in one aggregation.

    Mothers and babies are counted together: each row stands once for every unit that some measure counts.
    ``within`` tells which rows a measure covers (default: all). Measures with a flag as unit get 1 or 0.
    """
    units = sorted({s.unit for s in specs})
    flags, names = [], []
    for i, s in enumerate(specs):
        covered = F.col("_unit")["kind"] == s.unit
        if within is not None:
            covered = covered & within(s)
        for side, part in (("n", s.numerator), ("d", s.denominator)):
            if callable(part):
                names.append(f"_{side}{i}")
                flags.append(F.coalesce(covered & part(), F.lit(False)).cast("int").alias(names[-1]))
    ids = [F.struct(F.lit(u).alias("kind"), (F.lit(ONE) if u == ONE else F.col(u)).alias("id")) for u in units]
    flagged = rows.withColumn("_unit", F.explode(F.array(*ids))).select(*keys, "_unit", *flags)
    sums = flagged.groupBy(*keys, "_unit").agg(*[F.max(c).alias(c) for c in names]).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])
    measures = F.array(*[
        F.struct(
            F.lit(s.name).alias("Indicator"),
            F.col(f"_n{i}").cast("long").alias("numerator"),
            (F.col(f"_d{i}") if callable(s.denominator) else F.lit(None)).cast("long").alias("denominator"),
        )
        for i, s in enumerate(specs)
    ])
    return sums.select(*keys, F.explode(measures).alias("_m")).select(*keys, "_m.*")


def _count_specs(facts: Facts, specs: list[Spec]) -> DataFrame:
    """``merged_provider, Indicator, numerator, denominator`` for specs, one aggregation per frame.

    The counts of a frame are a few rows per provider. They are stored before the next
    frame is planned when a checkpoint folder is set, so that no plan holds them all.
    """
    from natalstat.session import checkpoint_dir

    if facts._counts is not None:
        return facts._counts.where(F.col("Indicator").isin([s.name for s in specs]))
    groups: dict[tuple, list[Spec]] = {}
    for s in specs:
        groups.setdefault((s.frame, s.back, s.length), []).append(s)
    stored = len(groups) > 1 and checkpoint_dir(facts.src.spark) is not None
    parts = [count_units(facts.frame(*key), members, ["merged_provider"]) for key, members in groups.items() if not stored]
    parts += [count_units(facts.frame(*key), members, ["merged_provider"]).checkpoint() for key, members in groups.items() if stored]
    return reduce(DataFrame.unionByName, parts)


def _expected_rows(facts: Facts, specs: list[Spec]) -> DataFrame | None:
    """Denominators from expected volumes (per window) and 1/0 submission flags."""
    rows = []
    for s in specs:
        if s.denominator == EXPECTED:
            ev = expected_volume(facts.src, facts.rp, s.back, s.length)
            rows.append(ev.select("merged_provider", F.lit(s.name).alias("Indicator"), F.col(EXPECTED).alias("_den")))
        elif s.denominator in (ONE, ONE_NOW):
            month = facts.rp if s.denominator == ONE_NOW else facts.rp.shift(-s.back + s.length - 1)
            sub = latest_submissions(facts.src.submissions, facts.src.org_links, month).select("merged_provider").distinct()
            rows.append(sub.select("merged_provider", F.lit(s.name).alias("Indicator"), F.lit(1).cast("long").alias("_den")))
    if not rows:
        return None
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def expected_providers(facts: Facts, months_back: int = 12) -> DataFrame:
    """Merged providers that submitted in the month or the ``months_back`` months before."""
    rp = facts.rp
    seen = facts.src.months("submissions", rp.shift(-months_back), rp).select("OrgCodeProvider").distinct()
    return orgs.merged_provider_map(facts.src.org_links, seen, rp).select("merged_provider").distinct()


def dq_providers(facts: Facts) -> DataFrame:
    """Open providers that ever submitted, and those that submitted in the last year under their merged code."""
    start, end = F.lit(facts.rp.start), F.lit(facts.rp.end)
    still_open = facts.src.org_units.where(
        (F.col("ORG_OPEN_DATE") <= end) & F.col("BUSINESS_END_DATE").isNull()
        & (F.col("ORG_CLOSE_DATE").isNull() | (F.col("ORG_CLOSE_DATE") >= start))
    ).select(F.col("ORG_CODE").alias("merged_provider"))
    ever = facts.src.submissions.select(F.col("OrgCodeProvider").alias("merged_provider")).distinct()
    return ever.join(still_open, "merged_provider", "left_semi").union(expected_providers(facts)).distinct()


def dq_measure_counts(facts: Facts, names: frozenset | None = None) -> DataFrame:
    """Raw and rounded counts, ratio and results of every DQ measure (or those in ``names``) per expected provider."""
    specs = [s for s in dq_specs() if names is None or s.name in names]
    counted = _count_specs(facts, specs)
    expected = _expected_rows(facts, specs)
    providers = dq_providers(facts)
    grid = providers.select("merged_provider", F.explode(F.array(*[F.lit(s.name) for s in specs])).alias("Indicator"))
    out = grid.join(counted, ["merged_provider", "Indicator"], "left")
    if expected is not None:
        out = out.join(expected, ["merged_provider", "Indicator"], "left").withColumn("denominator", F.coalesce("denominator", "_den")).drop("_den")
    out = out.withColumn("numerator", F.coalesce("numerator", F.lit(0)).cast("long")).withColumn(
        "denominator", F.coalesce("denominator", F.lit(0)).cast("long")
    )
    out = out.withColumn("numerator_rounded", round5("numerator")).withColumn("denominator_rounded", round5("denominator"))
    rules = _rules(facts, specs)
    out = out.join(broadcast_small(rules), "Indicator")
    bounds = (F.col("min_ratio"), F.col("max_ratio"), F.col("inclusive"))
    result = threshold_pass_columns(F.col("numerator"), F.col("denominator"), *bounds)
    rounded = threshold_pass_columns(F.col("numerator_rounded"), F.col("denominator_rounded"), *bounds)
    return out.select(
        F.col("merged_provider").alias("Org_Code"),
        "Indicator",
        "window_start",
        "window_end",
        "numerator",
        "denominator",
        "numerator_rounded",
        "denominator_rounded",
        ratio_3dp(F.col("numerator"), F.col("denominator")).alias("ratio"),
        rate("numerator_rounded", "denominator_rounded", 100, 1).alias("rate"),
        F.when(result, PASS).otherwise(FAIL).alias("Result"),
        F.when(rounded, PASS).otherwise(FAIL).alias("Rounded_Result"),
    )


def _rules(facts: Facts, specs: list[Spec]) -> DataFrame:
    """One row per measure: its window and pass range (a literal table of a few dozen rows)."""
    rows = []
    for s in specs:
        w = lookback_window(facts.rp, s.back, s.length)
        b = s.bounds
        rows.append((s.name, w.start, w.end, b.minimum, b.maximum, b.inclusive))
    schema = "Indicator string, window_start date, window_end date, min_ratio double, max_ratio double, inclusive boolean"
    return facts.src.spark.createDataFrame(
        [(n, ws, we, None if lo is None else float(lo), None if hi is None else float(hi), inc) for n, ws, we, lo, hi, inc in rows],
        schema,
    )


def provider_gates(dq: DataFrame) -> DataFrame:
    """Per provider and rate: whether no prerequisite measure failed on rounded counts."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(r.spec.name).alias("Rate"), F.lit(m).alias("Indicator")) for r in rate_specs() for m in r.prerequisites])
    )
    need = dq.select("Org_Code").distinct().select("Org_Code", pairs.alias("_p")).select("Org_Code", "_p.Rate", "_p.Indicator")
    joined = need.join(dq.select("Org_Code", "Indicator", "Rounded_Result"), ["Org_Code", "Indicator"], "left")
    return joined.groupBy("Org_Code", "Rate").agg(
        F.bool_and(F.coalesce(F.col("Rounded_Result") != FAIL, F.lit(True))).alias("gate_pass"),
        F.sort_array(F.collect_set(F.when(F.col("Rounded_Result") == FAIL, F.col("Indicator")))).alias("failed_measures"),
    )


def rate_rows(facts: Facts, rates: list[Rate], dq: DataFrame) -> DataFrame:
    """Long publication rows (Numerator, Denominator, Rate or Rate per Thousand, Result) of gated rates.

    Providers that submitted in the year show their counts; a provider with no counts
    and no companion coverage is 'DNS'; one failing its gate shows 0, 0 and 'Low DQ'.
    Roll-ups add the rounded counts of passing providers (A rate per thousand at
    provider and national level uses the raw counts, and a numerator of 1-7 prints '*').
    """
    counted = _count_specs(facts, [r.spec for r in rates])
    providers = expected_providers(facts)
    names = [r.spec.name for r in rates]
    grid = providers.select("merged_provider", F.explode(F.array(*[F.lit(n) for n in names])).alias("Indicator"))
    raw = grid.join(counted, ["merged_provider", "Indicator"], "left").select(
        F.col("merged_provider").alias("Org_Code"),
        "Indicator",
        F.coalesce("numerator", F.lit(0)).cast("long").alias("numerator"),
        F.coalesce("denominator", F.lit(0)).cast("long").alias("denominator"),
    )
    gates = provider_gates(dq).withColumnRenamed("Rate", "Indicator")
    companion = F.create_map(*[x for r in rates for x in (F.lit(r.spec.name), F.lit(r.dns_measure or ""))])
    dns_lookup = dq.select("Org_Code", F.col("Indicator").alias("_companion"), (F.col("numerator") > 0).alias("_covered"))
    per_thousand = F.create_map(*[x for r in rates for x in (F.lit(r.spec.name), F.lit(r.per_thousand))])
    prov = (
        raw.join(gates, ["Org_Code", "Indicator"], "left")
        .withColumn("_companion", companion[F.col("Indicator")])
        .join(dns_lookup, ["Org_Code", "_companion"], "left")
        .withColumn("gate_pass", F.coalesce("gate_pass", F.lit(True)))
        .withColumn("_dns", (F.col("numerator") == 0) & (F.col("denominator") == 0) & ~F.coalesce("_covered", F.lit(False)))
        .withColumn("_per_thousand", per_thousand[F.col("Indicator")])
        .where(~((F.col("Indicator") == "CQIMBWOI") & (F.col("numerator") == 0)))
    )
    prov_rows = prov.select(
        F.lit(PROVIDER).alias("Org_Level"), "Org_Code", "Indicator", "numerator", "denominator",
        round5("numerator").alias("num_r"), round5("denominator").alias("den_r"), "gate_pass", "_dns", "_per_thousand",
    )
    added = prov.where("gate_pass").withColumns({"num_r": round5_or_zero("numerator"), "den_r": round5_or_zero("denominator")})
    rolled = add_up(
        added, parents(facts.src, facts.rp), ["Indicator", "_per_thousand"], ["numerator", "denominator", "num_r", "den_r"]
    ).withColumns({"gate_pass": F.lit(True), "_dns": F.lit(False)})
    allrows = prov_rows.unionByName(rolled)
    raw_level = F.col("Org_Level").isin(PROVIDER, NATIONAL)
    per_k = F.when(raw_level, rate("numerator", "denominator", 1000, 0)).otherwise(rate("num_r", "den_r", 1000, 0))
    pct = rate("num_r", "den_r", 100, 1)
    low = ~F.col("gate_pass")
    dns = F.col("_dns")
    num_text = F.when(dns, "DNS").when(low, "0").otherwise(format_number(F.col("num_r")))
    den_text = F.when(dns, "DNS").when(low, "0").otherwise(format_number(F.col("den_r")))
    rate_text = (
        F.when(dns, "DNS")
        .when(low, "Low DQ")
        .when(~F.col("_per_thousand"), format_number(F.coalesce(pct, F.lit(0.0))))
        .when(F.col("num_r") > 7, format_number(F.coalesce(per_k, F.lit(0.0))))
        .when(F.col("num_r") == 0, "0")
        .otherwise("*")
    )
    currencies = F.array(
        F.struct(F.lit("Numerator").alias("Currency"), num_text.alias("Value")),
        F.struct(F.lit("Denominator").alias("Currency"), den_text.alias("Value")),
        F.struct(F.when(F.col("_per_thousand"), "Rate per Thousand").otherwise("Rate").alias("Currency"), rate_text.alias("Value")),
        F.struct(F.lit("Result").alias("Currency"), F.when(F.col("Org_Level") == PROVIDER, F.when(low, FAIL).otherwise(PASS)).alias("Value")),
    )
    return (
        allrows.select("Org_Level", "Org_Code", "Indicator", F.explode(currencies).alias("_c"))
        .select("Org_Level", "Org_Code", F.lit("CQIM_Rate").alias("IndicatorFamily"), "Indicator", "_c.Currency", "_c.Value")
        .where(F.col("Value").isNotNull())
    )


def dq_rows(dq: DataFrame) -> DataFrame:
    """Long publication rows of the DQ measures: provider level, DNS when both counts are 0."""
    dns = (F.col("numerator") == 0) & (F.col("denominator") == 0)
    currencies = F.array(
        F.struct(F.lit("Numerator").alias("Currency"), F.when(dns, "DNS").otherwise(format_number(F.col("numerator_rounded"))).alias("Value")),
        F.struct(F.lit("Denominator").alias("Currency"), F.when(dns, "DNS").otherwise(format_number(F.col("denominator_rounded"))).alias("Value")),
        F.struct(F.lit("Rate").alias("Currency"), F.when(dns, "DNS").otherwise(format_number(F.coalesce(F.col("rate"), F.lit(0.0)))).alias("Value")),
        F.struct(F.lit("Result").alias("Currency"), F.col("Rounded_Result").alias("Value")),
    )
    return dq.select(
        F.lit(PROVIDER).alias("Org_Level"), "Org_Code", F.lit("CQIM_DQ").alias("IndicatorFamily"), "Indicator", F.explode(currencies).alias("_c")
    ).select("Org_Level", "Org_Code", "IndicatorFamily", "Indicator", "_c.Currency", "_c.Value")


def publication_rows(facts: Facts) -> DataFrame:
    """Long rows of every DQ measure and of the twelve rates."""
    facts.count_all()
    dq = facts.dq()
    return dq_rows(dq).unionByName(rate_rows(facts, rate_specs(), dq))


def _facts(spark: SparkSession, source_dir: str, rp) -> Facts:
    return Facts(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def cqim_dq_measures(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The 35 data-quality measures per merged provider with windows, counts and pass or fail."""
    return dq_measure_counts(_facts(spark, source_dir, rp))


def dq_threshold_gate(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Per provider and clinical rate: the gate over its prerequisite DQ measures."""
    return provider_gates(_facts(spark, source_dir, rp).dq())


def cqim_rate(name: str, spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """One gated rate in long publication form, by its spec name (such as ``CQIMTears``)."""
    rates = [r for r in rate_specs() if r.spec.name == name]
    if not rates:
        raise KeyError(name)
    needed = frozenset(m for r in rates for m in (*r.prerequisites, r.dns_measure) if m)
    specs = [r.spec for r in rates] + [s for s in dq_specs() if s.name in needed]
    windows = tuple(sorted({(s.back, s.length) for s in specs if s.frame in ("births", "births_two_headers")}))
    facts = Facts(Sources(spark, source_dir), resolve_period(spark, source_dir, rp), windows=windows or BIRTH_WINDOWS)
    return rate_rows(facts, rates, facts.dq(needed))


def cqim_publication(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """DQ measure rows and all 12 rates, rolled up, with DNS and Low DQ markers.

    The DQ counts are checkpointed to the session's checkpoint folder when one is
    set, since both the DQ rows and every rate's gate read them.
    """
    return publication_rows(_facts(spark, source_dir, rp))


def _rate_query(name: str):
    def run(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
        return cqim_rate(name, spark, source_dir, rp)

    run.__name__ = RATE_NAMES[name]
    run.__doc__ = f"The {name} rate per provider and rolled up, gated on its DQ measures."
    return run


cqim_apgar_low = _rate_query("CQIMApgar")
cqim_breastfeeding = _rate_query("CQIMBreastfeeding")
cqim_postpartum_haemorrhage = _rate_query("CQIMPPH")
cqim_preterm_births = _rate_query("CQIMPreterm")
cqim_smoking_at_booking = _rate_query("CQIMSmokingBooking")
cqim_smoking_at_delivery = _rate_query("CQIMSmokingDelivery")
cqim_severe_tears = _rate_query("CQIMTears")
cqim_birth_without_intervention = _rate_query("CQIMBWOI")
cqim_vbac = _rate_query("CQIMVBAC")
cqim_robson_group1_caesarean = _rate_query("CQIMRobson01")
cqim_robson_group2_caesarean = _rate_query("CQIMRobson02")
cqim_robson_group5_caesarean = _rate_query("CQIMRobson05")
