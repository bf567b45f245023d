"""Domain constants. Every operator takes these as parameters with these defaults."""

from __future__ import annotations

# Daylight is a fixed local clock range, inclusive at both ends.
DAYLIGHT_FIRST_HOUR = 7
DAYLIGHT_LAST_HOUR = 19

# Bin limits: five bins from four limits, the lower bound of each bin inclusive.
CLOUD_LIMITS = (20, 40, 60, 80)
HUMIDITY_LIMITS = (20, 40, 60, 80)
WIND_LIMITS = (2.5, 5.0, 7.5, 10.0)

# Moist-air density: molar mass of dry air (kg/mol) and the gas constant (J/(mol K)).
MOLAR_MASS_AIR = 0.0289644
GAS_CONSTANT = 8.314462618
KELVIN_OFFSET = 273.15
HPA_TO_PA = 100.0
COMPRESSIBILITY_TERM = 1e-7

# Usable wind power: 0.5 * rho * v^3, times rotor efficiency and availability.
ROTOR_EFFICIENCY = 0.4
AVAILABILITY = 0.9

# Renewable score: weights of solar and wind in daylight; at night wind counts fully.
SOLAR_WEIGHT = 0.6
WIND_WEIGHT = 0.4

# Percentile calibration: the probabilities, in whole percent, used as scaling bounds.
LOWER_PERCENT = 5
UPPER_PERCENT = 95
MIN_BOUND_SPAN = 1e-6
MIN_SCALE_SPAN = 1e-9
APPROX_ACCURACY = 250

# Share above which an hour counts as sunny or windy.
GOOD_HOUR_THRESHOLD = 0.6

# Smallest baseline used as a divisor in percentage changes.
MIN_BASELINE = 1e-6

# Days kept per city-month by the ranking marts.
TOP_K = 5

# Source-system tags.
SRC_MANUAL = "manual"
SRC_SYNC = "airbyte"
SRC_DEFAULT = "openweather"
UNKNOWN = "Unknown"
