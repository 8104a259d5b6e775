"""Statistical and predictive models used to target the bonus programme."""
