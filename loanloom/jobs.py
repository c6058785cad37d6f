"""Job registry, grouped by subject area. Each job takes a session and a source and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.plans.arrears.defaults import (
    annual_default_rate,
    default_recovery_curve,
    default_survival_curve,
)
from loanloom.plans.arrears.episodes import cure_and_relapse, delinquency_episodes
from loanloom.plans.arrears.flows import bucket_flows_with_exits, roll_rate_backtest
from loanloom.plans.arrears.forecasts import (
    bucket_forecast,
    lifetime_default_probability,
)
from loanloom.plans.arrears.tail_risk import portfolio_tail_risk
from loanloom.plans.borrowers.exposure import (
    borrower_concentration,
    cross_default_exposure,
    largest_exposures,
)
from loanloom.plans.borrowers.history import (
    customer_credit_sequence,
    repeat_borrowing_cohorts,
)
from loanloom.plans.borrowers.identity import borrower_identity_groups
from loanloom.plans.borrowers.refinancing import refinancing_chains
from loanloom.plans.delivery.cycle import dashboard_refresh_cycle
from loanloom.plans.delivery.dashboard import (
    dashboard_export_ru,
    dashboard_tables_ru,
    issued_credits_ru,
)
from loanloom.plans.delivery.dimensions import dashboard_dimensions
from loanloom.plans.delivery.publish import minimal_warehouse_marts, publish_all_marts
from loanloom.plans.kpis.branches import branch_monthly_scorecard
from loanloom.plans.kpis.cube import dashboard_kpi_cube
from loanloom.plans.kpis.reports import (
    fpd_rate,
    issuance_summary,
    portfolio_at_risk,
    portfolio_volume,
    reserve_totals,
    roll_rate_matrix,
    vintage_curve,
)
from loanloom.plans.kpis.trends import lagged_portfolio_at_risk, par_change_attribution
from loanloom.plans.loading.credit_changes import credit_changes_merge
from loanloom.plans.loading.credit_history import credit_version_history
from loanloom.plans.loading.month_close import month_close_restatement
from loanloom.plans.loading.refresh import (
    issued_credits_refresh,
    portfolio_snapshots_refresh,
)
from loanloom.plans.loading.state_export import state_export_load, state_export_merge
from loanloom.plans.marts.first_payment_default import first_payment_default
from loanloom.plans.marts.issued_credits import issued_credits
from loanloom.plans.marts.loan_loss_reserves import loan_loss_reserves
from loanloom.plans.marts.portfolio_snapshots import portfolio_snapshots
from loanloom.plans.marts.roll_rate import roll_rate
from loanloom.plans.marts.vintage import vintage
from loanloom.plans.models.anomalies import office_anomaly_scores
from loanloom.plans.models.behaviour import cure_propensity_model, early_warning_model
from loanloom.plans.models.effects import vintage_age_period_cohort
from loanloom.plans.models.first_payment import fpd_score_model
from loanloom.plans.models.segments import repayment_behaviour_segments
from loanloom.plans.origination.cohorts import vintage_projection, vintage_triangle
from loanloom.plans.origination.first_payments import (
    early_payment_default,
    fpd_later_outcome,
    fpd_weight_of_evidence,
)
from loanloom.plans.origination.fraud import never_paid_watchlist, originator_risk_flags
from loanloom.plans.origination.mix import early_closure_rates, issuance_stability_index
from loanloom.plans.portfolio.audit import audit_sample
from loanloom.plans.portfolio.daily import daily_credit_snapshots, daily_portfolio
from loanloom.plans.portfolio.estimates import (
    approx_active_borrowers,
    approx_balance_quantiles,
    par_bootstrap_error,
)
from loanloom.plans.portfolio.month_ends import (
    bucket_distribution,
    month_end_portfolio,
    portfolio_movement,
)
from loanloom.plans.quality.source_checks import source_quality_report
from loanloom.plans.quality.state_history import (
    overdue_counter_breaks,
    state_coverage_gaps,
    state_timeline,
)
from loanloom.plans.reserves.adequacy import (
    expected_credit_loss,
    reserve_coverage,
    reserve_reconciliation,
)
from loanloom.plans.reserves.changes import (
    reserve_class_migration,
    reserve_movement,
    reserve_reason_breakdown,
)
from loanloom.plans.schedules.repayments import (
    maturity_ladder,
    schedule_arrears,
    schedule_profile,
)
from loanloom.plans.staff.caseloads import (
    officer_portfolio_ranking,
    officer_timeline,
    unattended_arrears,
)
from loanloom.plans.staff.collectors import collection_effectiveness, escalation_delay
from loanloom.streaming.alerts import stream_delinquency_alerts, stream_fpd_alerts
from loanloom.streaming.feeds import stream_export_intake, stream_load_monitor
from loanloom.streaming.marts import stream_current_state, stream_portfolio_snapshots
from loanloom.streaming.totals import (
    stream_daily_issuance,
    stream_month_end_par,
    stream_roll_rate_matrix,
)

Job = Callable[..., DataFrame]

SUBJECTS: dict[str, tuple[Job, ...]] = {
    "Marts": (
        issued_credits,
        portfolio_snapshots,
        loan_loss_reserves,
        first_payment_default,
        vintage,
        roll_rate,
    ),
    "Delivery": (
        publish_all_marts,
        minimal_warehouse_marts,
        dashboard_refresh_cycle,
        dashboard_dimensions,
        dashboard_tables_ru,
        dashboard_export_ru,
        issued_credits_ru,
    ),
    "Loading": (
        state_export_load,
        state_export_merge,
        credit_changes_merge,
        credit_version_history,
        issued_credits_refresh,
        portfolio_snapshots_refresh,
        month_close_restatement,
    ),
    "Data quality": (
        source_quality_report,
        state_coverage_gaps,
        state_timeline,
        overdue_counter_breaks,
    ),
    "Dashboard measures": (
        dashboard_kpi_cube,
        branch_monthly_scorecard,
        portfolio_volume,
        portfolio_at_risk,
        fpd_rate,
        reserve_totals,
        roll_rate_matrix,
        vintage_curve,
        issuance_summary,
        lagged_portfolio_at_risk,
        par_change_attribution,
    ),
    "Portfolio": (
        month_end_portfolio,
        daily_credit_snapshots,
        daily_portfolio,
        bucket_distribution,
        portfolio_movement,
        approx_active_borrowers,
        approx_balance_quantiles,
        par_bootstrap_error,
        audit_sample,
    ),
    "Schedules": (
        schedule_profile,
        schedule_arrears,
        maturity_ladder,
    ),
    "Origination": (
        vintage_triangle,
        early_payment_default,
        never_paid_watchlist,
        fpd_later_outcome,
        originator_risk_flags,
        early_closure_rates,
        issuance_stability_index,
        vintage_projection,
        fpd_weight_of_evidence,
    ),
    "Arrears and defaults": (
        bucket_flows_with_exits,
        delinquency_episodes,
        cure_and_relapse,
        annual_default_rate,
        default_survival_curve,
        default_recovery_curve,
        bucket_forecast,
        lifetime_default_probability,
        roll_rate_backtest,
        portfolio_tail_risk,
    ),
    "Reserves": (
        reserve_reconciliation,
        reserve_coverage,
        reserve_movement,
        reserve_class_migration,
        reserve_reason_breakdown,
        expected_credit_loss,
    ),
    "Staff": (
        officer_timeline,
        officer_portfolio_ranking,
        collection_effectiveness,
        escalation_delay,
        unattended_arrears,
    ),
    "Borrowers": (
        customer_credit_sequence,
        largest_exposures,
        borrower_concentration,
        cross_default_exposure,
        repeat_borrowing_cohorts,
        refinancing_chains,
        borrower_identity_groups,
    ),
    "Models": (
        fpd_score_model,
        early_warning_model,
        cure_propensity_model,
        repayment_behaviour_segments,
        vintage_age_period_cohort,
        office_anomaly_scores,
    ),
    "Streams": (
        stream_export_intake,
        stream_current_state,
        stream_portfolio_snapshots,
        stream_month_end_par,
        stream_roll_rate_matrix,
        stream_fpd_alerts,
        stream_delinquency_alerts,
        stream_daily_issuance,
        stream_load_monitor,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
