"""Sales attribution and commission calculation for every level of the sales hierarchy."""
