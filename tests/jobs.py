"""Query name -> library job, for the tests that run jobs by name."""

from feedtables.plans import ads, sales, sales_reports, social, unwrap

JOBS = {
    "sales_history_table": sales.sales_history_job,
    "sales_summary_table": sales.sales_summary_job,
    "sales_price_details_table": sales.sales_price_details_job,
    "commission_split": sales.commission_split_job,
    "payment_labels": sales.payment_labels_job,
    "buyer_country_codes": sales.buyer_country_codes_job,
    "product_monthly_revenue": sales_reports.product_monthly_revenue_job,
    "platform_fee_monthly": sales_reports.platform_fee_monthly_job,
    "payment_mix_monthly": sales_reports.payment_mix_monthly_job,
    "installment_profile": sales_reports.installment_profile_job,
    "subscription_recurrence": sales_reports.subscription_recurrence_job,
    "refund_chargeback_rates": sales_reports.refund_chargeback_rates_job,
    "buyer_repeat_purchases": sales_reports.buyer_repeat_purchases_job,
    "coupon_usage": sales_reports.coupon_usage_job,
    "country_revenue": sales_reports.country_revenue_job,
    "sales_commission_lines": sales_reports.sales_commission_lines_job,
    "owner_income_daily": sales_reports.owner_income_daily_job,
    "commission_earnings_by_user": sales_reports.commission_earnings_by_user_job,
    "transactions_missing_details": sales_reports.transactions_missing_details_job,
    "status_transitions": sales_reports.status_transitions_job,
    "status_transition_matrix": sales_reports.status_transition_matrix_job,
    "classify_history_changes": sales_reports.classify_history_changes_job,
    "campaign_daily_totals": ads.campaign_daily_totals_job,
    "campaign_cost_per_lead": ads.campaign_cost_per_lead_job,
    "campaign_weekly_rollup": ads.campaign_weekly_rollup_job,
    "spend_anomalies": ads.spend_anomalies_job,
    "ad_funnel_rates": ads.ad_funnel_rates_job,
    "extract_counts_per_campaign": ads.extract_counts_per_campaign_job,
    "ad_name_changes": ads.ad_name_changes_job,
    "campaign_list": ads.campaign_list_job,
    "campaign_slice": ads.campaign_slice_job,
    "ad_restatement_audit": ads.ad_restatement_audit_job,
    "follower_growth_daily": social.follower_growth_daily_job,
    "caption_hashtag_counts": social.caption_hashtag_counts_job,
    "audience_top_cities": social.audience_top_cities_job,
    "late_status_changes": sales_reports.late_status_changes_job,
    "sales_quality_report": sales_reports.sales_quality_report_job,
    "affiliate_monthly_leaderboard": sales_reports.affiliate_monthly_leaderboard_job,
    "buyer_cohort_retention": sales_reports.buyer_cohort_retention_job,
    "top_ads_by_roas": ads.top_ads_by_roas_job,
    "video_retention_curve": ads.video_retention_curve_job,
    "account_reach_rolling_7d": social.account_reach_rolling_7d_job,
    "social_account_table": social.social_account_job,
    "media_metric_growth": social.media_metric_growth_job,
    "media_detail_failures": social.media_detail_failures_job,
    "engagement_rate_by_media_type": social.engagement_rate_by_media_type_job,
    "post_vs_story_performance": social.post_vs_story_performance_job,
    "content_engagement_ranking": social.content_engagement_ranking_job,
    "unwrap_detail_pages": unwrap.unwrap_detail_pages_job,
    "ad_performance_table": ads.ad_performance_job,
    "social_demographics_table": social.social_demographics_job,
    "audience_share_by_label": social.audience_share_by_label_job,
}
