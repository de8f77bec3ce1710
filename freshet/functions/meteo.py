"""Meteorological unit conversions and formulas."""


def kelvin_to_celsius(kelvin: str) -> str:
    """Convert kelvin to degrees Celsius."""
    return f"({kelvin} - 273.15D)"


def metres_to_millimetres(metres: str) -> str:
    """Convert metres to millimetres."""
    return f"({metres} * 1000)"


def _vapour_pressure(celsius: str) -> str:
    """Apply the Magnus formula, omitting the constant factor that cancels in a ratio."""
    return f"pow(10, try_divide(7.5D * {celsius}, 237.3D + {celsius}))"


def relative_humidity(temperature: str, dew_point: str) -> str:
    """Return percent humidity, capped at 100, from Celsius inputs; null if either is null."""
    ratio = (
        f"try_divide({_vapour_pressure(dew_point)}, {_vapour_pressure(temperature)})"
    )
    return f"IF({ratio} > 1, 100, 100 * {ratio})"
