"""Multi-level referral hierarchy and recruitment reports."""
