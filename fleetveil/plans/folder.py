"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one parquet dataset per input table (see ``fleetveil.tables``).
These are the entry points a scheduler or the command line calls; they only
read inputs and wire library operators together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetveil import tables as T
from fleetveil.operators import catalog_dummies as cd
from fleetveil.operators import exposure as ex
from fleetveil.operators import frames as fr
from fleetveil.operators import joins as jn
from fleetveil.operators import latency as lat
from fleetveil.operators import location as loc
from fleetveil.operators import policy as pol
from fleetveil.operators import popularity as pop
from fleetveil.operators import routing as rt
from fleetveil.operators import scene as sc
from fleetveil.operators import scene_model as scm
from fleetveil.operators import switches as sw
from fleetveil.operators import trails
from fleetveil.operators.speed import speed_walk as _speed_walk
from fleetveil.plans import correction as cor
from fleetveil.plans import frame_release as frl
from fleetveil.plans import fused_release as fu
from fleetveil.plans import gps_release as gps
from fleetveil.plans import reports, stamped
from fleetveil.plans import unsegmented as uns
from fleetveil.session import stage_folder
from fleetveil.sources import catalog as cat
from fleetveil.sinks import publish as pub
from fleetveil.sources import commands as cmd
from fleetveil.sources import drives as dr
from fleetveil.sources import frame_files as ff
from fleetveil.sources import gps as gsrc
from fleetveil.streaming import runs

DEFAULT_SEED = 20260302


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_table(spark, root, name)


def _readings(spark, root):
    return gsrc.parse_gps_readings(_read(spark, root, T.GPS_MESSAGES))


def _history(spark, root):
    return pol.command_state_history(
        cmd.parse_commands(_read(spark, root, T.USER_COMMANDS),
                           _read(spark, root, T.TECHNIQUE_CATALOG)))


# --- sources -----------------------------------------------------------------

def parse_gps_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from the raw GPS message log."""
    return _readings(spark, root)


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """GPS messages that cannot become readings, with the reason."""
    return gsrc.rejected_readings(_read(spark, root, T.GPS_MESSAGES))


def trace_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The full 31-field typed trace of every valid GPS message."""
    return gsrc.trace_csv_scan(_read(spark, root, T.GPS_MESSAGES))


def parse_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed owner commands."""
    return cmd.parse_commands(_read(spark, root, T.USER_COMMANDS),
                              _read(spark, root, T.TECHNIQUE_CATALOG))


def rejected_commands(spark: SparkSession, root: str) -> DataFrame:
    """Invalid command lines and changes naming unknown ids."""
    return cmd.rejected_commands(_read(spark, root, T.USER_COMMANDS),
                                 _read(spark, root, T.TECHNIQUE_CATALOG))


def policy_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The technique catalog with its arguments as a map."""
    return cat.policy_catalog(_read(spark, root, T.TECHNIQUE_CATALOG))


# --- policy ------------------------------------------------------------------

def command_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Control state after every accepted command."""
    return _history(spark, root)


def current_policy_state(spark: SparkSession, root: str) -> DataFrame:
    """Control state now in force per vehicle that sent commands."""
    return pol.current_policy_state(_read(spark, root, T.USER_COMMANDS),
                                    _history(spark, root))


def policy_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its owner's state at the reading's time."""
    return pol.policy_asof(_readings(spark, root), _history(spark, root))


def evaluate_policy(spark: SparkSession, root: str) -> DataFrame:
    """Policy ids per reading from flags and the fixed geofence."""
    return pol.evaluate_policy(_readings(spark, root), _history(spark, root), "gated")


def evaluate_policy_honor_ids(spark: SparkSession, root: str) -> DataFrame:
    """Policy ids per reading honouring stored location and image ids."""
    return pol.evaluate_policy(_readings(spark, root), _history(spark, root), "honor_ids")


def evaluate_ungated(spark: SparkSession, root: str) -> DataFrame:
    """Policy ids per reading ignoring the on/off flags."""
    return pol.evaluate_policy(_readings(spark, root), _history(spark, root), "ungated")


def evaluate_warmup(spark: SparkSession, root: str) -> DataFrame:
    """Speed walk after each vehicle's first ten readings."""
    return pol.evaluate_warmup(_readings(spark, root))


def geofence_flag(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside the fixed home geofence."""
    return pol.geofence_flag(_readings(spark, root))


def home_geofence(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside each vehicle's own home geofence."""
    return pol.home_geofence(_readings(spark, root), _read(spark, root, T.VEHICLE_HOMES))


def _decided(spark, root, mode="gated"):
    return pol.evaluate_policy(_readings(spark, root), _history(spark, root), mode)


def policy_switch_log(spark: SparkSession, root: str) -> DataFrame:
    """Technique switches per vehicle and kind."""
    return sw.policy_switch_log(_decided(spark, root))


def geofence_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Location technique changes at the geofence."""
    return sw.geofence_transitions(_decided(spark, root))


def situation_flag_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Periods with speed or camera processing switched off."""
    return sw.situation_flag_timeline(_history(spark, root))


def policy_exposure_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-vehicle treatment counts and switches."""
    decided = _decided(spark, root)
    return sw.policy_exposure_by_vehicle(decided, sw.policy_switch_log(decided))


def policy_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle share of readings under the speed walk."""
    return reports.policy_share_report(policy_exposure_by_vehicle(spark, root))


# --- speed and location --------------------------------------------------------

def speed_walk(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every vehicle's speed replaced by the bounded random walk."""
    r = _readings(spark, root).select("vehicle_id", "seq", "ts", "vel")
    return _speed_walk(r, seed=seed)


def beta_noise(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One repeatable Beta draw per reading, shaped by its speed."""
    return reports.beta_noise(_readings(spark, root), seed=seed)


def location_grid(spark: SparkSession, root: str) -> DataFrame:
    """The 100 candidate cells around every reading."""
    return loc.location_grid(_readings(spark, root))


def dummy_trials(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Candidate dummy sets per reading."""
    return loc.dummy_trials(_readings(spark, root), seed=seed)


def location_dummies(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each position replaced by the anchor cell and two dummy cells."""
    return loc.location_dummies(spark, _readings(spark, root), seed=seed)


def location_dummies_true_anchor(spark: SparkSession, root: str,
                                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Dummies anchored on the true cell, in a seeded random order."""
    return loc.location_dummies_true_anchor(spark, _readings(spark, root), seed=seed)


def trace_slice(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 readings of every vehicle's trace."""
    return trails.trace_slice(_readings(spark, root))


def trajectory_trail(spark: SparkSession, root: str) -> DataFrame:
    """The 20 positions before each reading."""
    return trails.trajectory_trail(_readings(spark, root))


# --- end-to-end GPS job --------------------------------------------------------

def _gps_job(spark, root, seed, homes=None):
    return gps.gps_release(spark, _read(spark, root, T.GPS_MESSAGES),
                           _read(spark, root, T.USER_COMMANDS),
                           _read(spark, root, T.TECHNIQUE_CATALOG), seed=seed, homes=homes)


def gps_release(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Released readings of the GPS privacy job."""
    return _gps_job(spark, root, seed).released


def gps_release_home_geofence(spark: SparkSession, root: str,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Released readings with each vehicle's own home geofence."""
    return _gps_job(spark, root, seed, homes=_read(spark, root, T.VEHICLE_HOMES)).released


def release_audit(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Privacy laws checked on the GPS job's release."""
    job = _gps_job(spark, root, seed)
    return reports.release_audit(job.released, job.decided)


def home_inference_audit(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether the GPS job's release still tells where each owner lives."""
    return ex.home_inference_audit(_gps_job(spark, root, seed).released,
                                   _read(spark, root, T.VEHICLE_HOMES))


def speed_inference_audit(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether the GPS job's released positions give back the true speeds."""
    return ex.speed_inference_audit(_gps_job(spark, root, seed).released, _readings(spark, root))


def release_correction(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                       path: str | None = None) -> DataFrame:
    """Speeds of a first GPS release that late commands change, replaced in its table.

    The table is written to ``path``, or to the run's own stage folder.
    """
    late = cor.late_release(spark, _read(spark, root, T.GPS_MESSAGES),
                            _read(spark, root, T.USER_COMMANDS),
                            _read(spark, root, T.TECHNIQUE_CATALOG), seed)
    return late.write(path or f"{stage_folder(spark)}/released_readings")


def late_command_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Readings treated under an outdated policy because a command came late."""
    return ex.late_command_exposure(_readings(spark, root), parse_commands(spark, root))


# --- frames --------------------------------------------------------------------

def _frames(spark, root):
    return _read(spark, root, T.CAMERA_FRAMES)


def _scenes(spark, root):
    return _read(spark, root, T.SCENE_CLASSES)


def frames_decode(spark: SparkSession, root: str) -> DataFrame:
    """Pixel rows (BGR) of every decodable frame."""
    return fr.frames_decode(_frames(spark, root))


def frames_encode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded frames encoded back to PNG."""
    return fr.frames_encode(fr.frames_decode(_frames(spark, root)))


def class_mask(spark: SparkSession, root: str) -> DataFrame:
    """Per-frame mask of the scenery to hide."""
    return fr.class_mask(_frames(spark, root), _scenes(spark, root))


def frames_blackout(spark: SparkSession, root: str) -> DataFrame:
    """Hidden scenery turned black."""
    return fr.masked_technique(_frames(spark, root), _scenes(spark, root), "blackout")


def frames_pixelate(spark: SparkSession, root: str) -> DataFrame:
    """Hidden scenery replaced by 50 x 50 cells."""
    return fr.masked_technique(_frames(spark, root), _scenes(spark, root), "pixelate",
                               {"cells": 50})


def frames_blur(spark: SparkSession, root: str) -> DataFrame:
    """Hidden scenery replaced by a 50 x 50 box blur."""
    return fr.masked_technique(_frames(spark, root), _scenes(spark, root), "blur",
                               {"kernel": 50})


def frames_resize(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable frame rescaled to 8 x 6."""
    return fr.frames_resize(_frames(spark, root), 8, 6)


def rejected_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames that cannot be anonymised safely, with the reason."""
    return fr.rejected_frames(_frames(spark, root), _scenes(spark, root))


def frame_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """PNG frame files keyed by numeric stem, in capture order."""
    return ff.frame_order(_frames(spark, root))


def publish_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frame messages per vehicle in capture order."""
    return pub.frame_messages(ff.frame_folder_scan(_frames(spark, root)))


def _frame_job(spark, root, mode):
    return frl.frame_release(spark, _frames(spark, root), _read(spark, root, T.USER_COMMANDS),
                             _read(spark, root, T.TECHNIQUE_CATALOG), _scenes(spark, root),
                             mode)


def frame_release(spark: SparkSession, root: str) -> DataFrame:
    """Released frames of the camera privacy job."""
    return _frame_job(spark, root, "gated").released.select(
        "frame_id", "vehicle_id", "frame_ts", "content")


def frame_release_honor_ids(spark: SparkSession, root: str) -> DataFrame:
    """Released frames with the owner's chosen image technique."""
    return _frame_job(spark, root, "honor_ids").released.select(
        "frame_id", "vehicle_id", "frame_ts", "image_policy", "content")


def _unsegmented_job(spark, root):
    return uns.unsegmented_frame_release(
        spark, _frames(spark, root), _read(spark, root, T.USER_COMMANDS),
        _read(spark, root, T.TECHNIQUE_CATALOG), _scenes(spark, root))


def unsegmented_frame_release(spark: SparkSession, root: str) -> DataFrame:
    """Frames withheld for want of a class map, released by a learned one."""
    return _unsegmented_job(spark, root).frames.select(
        "frame_id", "vehicle_id", "held_out", "class_map", "content")


def scene_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of pixels per scene class that the learned class maps get right."""
    return _unsegmented_job(spark, root).accuracy


# --- joins and fusion ----------------------------------------------------------------

def reading_frame_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Readings with every frame taken 0 to 2 s after them (or nulls)."""
    return jn.reading_frame_pairs(_readings(spark, root),
                                  fr.distinct_frames(_frames(spark, root)), 2.0, "left")


def reading_frame_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Readings with the frames taken within one minute after them."""
    return jn.reading_frame_pairs(_readings(spark, root),
                                  fr.distinct_frames(_frames(spark, root)), 60.0, "inner")


def one_frame_per_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its earliest frame within 2 s, or nulls."""
    r = _readings(spark, root).select("vehicle_id", "seq", "ts")
    return jn.one_frame_per_reading(r, fr.distinct_frames(_frames(spark, root)), 2.0)


def frame_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, the share of readings that find a frame."""
    return jn.frame_match_rate(one_frame_per_reading(spark, root))


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Readings with re-sent payloads removed."""
    return fu.stream_dedup(gsrc.readings_with_payload(_read(spark, root, T.GPS_MESSAGES)))


def _fused_job(spark, root, seed):
    return fu.fused_release(spark, _read(spark, root, T.GPS_MESSAGES), _frames(spark, root),
                            _read(spark, root, T.USER_COMMANDS),
                            _read(spark, root, T.TECHNIQUE_CATALOG), _scenes(spark, root),
                            seed=seed)


def fused_release(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Released rows of the fused job."""
    return _fused_job(spark, root, seed).released


def policy_gated_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames admitted once the owner switched speed to the walk."""
    return rt.policy_gated_frames(_frames(spark, root), _history(spark, root))


def route_streams(spark: SparkSession, root: str) -> DataFrame:
    """Which sensor stream flows per record, by the owner's flags."""
    return rt.route_streams(_readings(spark, root), _frames(spark, root), _history(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings too late for a two-second event-time watermark."""
    return rt.late_row_report(_readings(spark, root))


# --- files, logs and catalogs --------------------------------------------------------

def drive_folder_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed trace from recorded drive folders."""
    return dr.drive_folder_ingest(_read(spark, root, T.DRIVE_FILES))


def publish_readings(spark: SparkSession, root: str) -> DataFrame:
    """One GPS message per recorded sample, in sample order."""
    return pub.trace_messages(dr.drive_folder_ingest(_read(spark, root, T.DRIVE_FILES)))


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    """Stage durations of every valid timer line."""
    return lat.stage_latency(_read(spark, root, T.TIMER_LOG))


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run stage latency summary in ms."""
    return lat.latency_summary(lat.stage_latency(_read(spark, root, T.TIMER_LOG)))


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate stage latency percentiles across runs."""
    return lat.latency_quantiles_approx(lat.stage_latency(_read(spark, root, T.TIMER_LOG)))


def latency_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Latency of records by how many came in within the second before."""
    return lat.latency_by_load(_read(spark, root, T.TIMER_LOG))


def redeploy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cost of attaching and detaching streams."""
    return lat.redeploy_summary(_read(spark, root, T.REDEPLOY_LOG))


def popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Places ranked by use, least used first, per catalog."""
    return pop.popularity_rank(_read(spark, root, T.PLACE_CATALOG))


def popularity_update(spark: SparkSession, root: str) -> DataFrame:
    """Use counts after counting each reading's nearest place once."""
    places = _read(spark, root, T.PLACE_CATALOG)
    releases = pop.nearest_place_releases(_readings(spark, root),
                                          _read(spark, root, T.VEHICLE_HOMES), places)
    return pop.popularity_update(places, releases)


# --- streams -------------------------------------------------------------------------

def gps_message_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The GPS topic landed by the ingest stream, run in two legs."""
    return runs.run_gps_ingest(spark, root).select("vehicle_id", "seq", "msg_ts", "payload")


def topic_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """All topics archived message by message, run in two legs."""
    return runs.run_topic_archive(spark, root)


def command_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """The state history kept by the command stream, run in two legs."""
    return runs.run_command_state_stream(spark, root).select(
        "vehicle_id", "seq", "cmd_ts", "location_id", "image_id", "speed_id", "speed_on",
        "camera_on")


def frame_release_stream(spark: SparkSession, root: str) -> DataFrame:
    """Frames released by the camera stream, run in two legs."""
    released, _late = runs.run_frame_release_stream(spark, root)
    return released.select("frame_id", "vehicle_id", "frame_ts", "content")


def stream_attach_detach(spark: SparkSession, root: str) -> DataFrame:
    """Timings of attaching and detaching named streams."""
    return runs.run_attach_detach(spark, root)


def frame_timer_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Frames the fused stream delivered while logging a timer per record."""
    return runs.run_frame_timer_fanout(spark, _fused_job(spark, root, DEFAULT_SEED).released)


def stage_stamp(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One five-stage timer line per released reading."""
    return stamped.stamped_gps_release(spark, _read(spark, root, T.GPS_MESSAGES),
                                       _read(spark, root, T.USER_COMMANDS),
                                       _read(spark, root, T.TECHNIQUE_CATALOG), seed)


def catalog_dummies(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each reading's place released with two catalog dummies."""
    return cd.catalog_dummies(_readings(spark, root), _read(spark, root, T.VEHICLE_HOMES),
                              _read(spark, root, T.PLACE_CATALOG), seed=seed)


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Readings without enough catalog places to hide among."""
    return cd.catalog_rejects(_readings(spark, root), _read(spark, root, T.VEHICLE_HOMES),
                              _read(spark, root, T.PLACE_CATALOG))


def catalog_use_counts(spark: SparkSession, root: str) -> DataFrame:
    """Place use counts after all readings' catalog releases."""
    return cd.catalog_use_counts(_read(spark, root, T.PLACE_CATALOG),
                                 catalog_dummies(spark, root))


def frames_segment(spark: SparkSession, root: str) -> DataFrame:
    """A scene class per pixel, learned from the frames that carry class maps."""
    frames, scenes = _frames(spark, root), _scenes(spark, root)
    return sc.frames_segment(frames, scenes, scm.fit_scene_model(frames, scenes))


def frames_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Every frame with the route inset of the vehicle's reading of the same index."""
    readings = _readings(spark, root)
    numbered = trails.trace_slice(readings, 1, 2 ** 62).select("vehicle_id", "seq", "pos")
    trail = trails.trajectory_trail(readings).join(numbered, ["vehicle_id", "seq"]) \
        .join(readings.select("vehicle_id", "seq", "lat", "lon"), ["vehicle_id", "seq"])
    return sc.frames_overlay(sc.frames_in_order(_frames(spark, root)), trail)


def drive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Drive samples that cannot be ingested, with the reason."""
    return dr.drive_rejects(_read(spark, root, T.DRIVE_FILES))


def invalid_timer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of invalid stage-timer lines per run and stream."""
    return lat.invalid_timer_lines(_read(spark, root, T.TIMER_LOG))
