"""Analysis of how the completeness criteria relate to views, clicks and shares."""
