"""An independent formatter for doubles as the JVM prints them, used to check the Spark form."""

import math


def java_double(d: float) -> str:
    """Shortest digits that read back exactly; plain from 0.001 to below 10
    million with at least one decimal, else ``d.dddE<exp>``."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    text = repr(abs(d))
    mantissa, _, exp = text.partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    leading = len(whole + frac) - len(digits)
    point = len(whole) + (int(exp) if exp else 0) - leading
    digits = digits.rstrip("0") or "0"
    sign = "-" if d < 0 else ""
    if 1e-3 <= abs(d) < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            body = digits + "0" * (point - len(digits)) + ".0"
        else:
            body = digits[:point] + "." + digits[point:]
    else:
        body = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return sign + body
