"""DataFrame-to-DataFrame steps: profiles, scaling, the forest, risk tiers, evaluation, reports."""
