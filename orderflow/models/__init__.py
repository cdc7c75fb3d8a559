"""Models trained on order history. Predictive models are evaluated on a later holdout period."""
