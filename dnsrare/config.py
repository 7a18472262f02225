"""Parameters of the DNS analysis, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisConfig:
    user_domain: str = "norvane"     # the operator's own domain, as a bare label ('' for none)
    dup_factor: int = 1000           # weight of each benign feedback row
    topic_count: int = 20            # K
    max_iterations: int = 50         # EM iterations
    alpha: float = 1.02              # document concentration, > 1
    beta: float = 1.001              # topic concentration, > 1
    seed: str = "0"                  # seed of the hashed EM start
    threshold: float | None = 1.0    # keep -1 < score <= threshold; None keeps corrupt rows too
    max_results: int = -1            # row limit when above 0
    delimiter: str = ","             # CSV delimiter of the published scores
