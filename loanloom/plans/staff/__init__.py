"""Reports on the officers assigned to credits."""
