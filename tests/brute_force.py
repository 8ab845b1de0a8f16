"""Pure Python reference implementations of the EMAs and crossovers, used to verify the Spark operators."""

import math


def emas(prices, span):
    alpha = 2 / (span + 1)
    ema = None
    missing_count = 0
    result = []
    for price in prices:
        if price is None or not math.isfinite(price):
            missing_count += 1
        else:
            decay = (1 - alpha) ** (missing_count + 1)
            ema = (
                price
                if ema in (None, price)
                else (decay * ema + alpha * price) / (decay + alpha)
            )
            missing_count = 0
        result.append(ema)
    return result


def find_crossovers(prices):
    """Return the index and category code of every crossover, treating each bar with a finite price as complete."""
    valid_indices = [
        index
        for index, price in enumerate(prices)
        if price is not None and math.isfinite(price)
    ]
    crossovers = []
    for fast_span, slow_span, upward_code in ((20, 50, 1), (50, 200, 3)):
        fast_emas = emas(prices, fast_span)
        slow_emas = emas(prices, slow_span)
        for prev_index, index in zip(valid_indices, valid_indices[1:]):
            prev_spread = fast_emas[prev_index] - slow_emas[prev_index]
            spread = fast_emas[index] - slow_emas[index]
            if prev_spread < 0 < spread or prev_spread > 0 > spread:
                crossovers.append((index, upward_code + (spread < 0)))
    return sorted(crossovers)
