"""Column expressions shared by the operators."""

from fleetveil.functions.geo import (HOME_LAT, HOME_LON, HOME_RADIUS_DEG,
                                     planar_distance, point)
from fleetveil.functions.noise import (beta_draw, beta_shape, noise_key,
                                       uniform)
from fleetveil.functions.numeric import (clamp, finite_double, percent_label,
                                         round_half_ceiling, strict_int,
                                         strict_long)
from fleetveil.functions.timefmt import (entropy, epoch_to_timestamp,
                                         parse_sensor_time, utc_day)

__all__ = [
    "HOME_LAT", "HOME_LON", "HOME_RADIUS_DEG", "planar_distance", "point",
    "beta_draw", "beta_shape", "noise_key", "uniform", "clamp",
    "finite_double", "percent_label", "round_half_ceiling", "strict_int",
    "strict_long", "entropy", "epoch_to_timestamp", "parse_sensor_time",
    "utc_day",
]
