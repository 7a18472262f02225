"""Writers: published scores, quarantined rows and score write-back."""
