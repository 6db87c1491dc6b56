"""User-facing display labels for reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Default headings by column name, as familiar to report users. A "report.column" key applies only to that report.
HEADINGS = {
    "agent_code": "Code",
    "agent_name": "Họ tên",
    "title": "Chức danh",
    "channel": "Channel",
    "team_code": "Code UM",
    "hire_date": "Thời gian bắt đầu",
    "sm_name": "QUẢN LÝ CẤP 1 (SM)",
    "sd_code": "Code SD",
    "sd_name": "QUẢN LÝ CẤP 2 (SD)",
    "cd_code": "Code CD",
    "cd_name": "Giám đốc Kênh (CD)",
    "paid_date": "Ngày thanh toán",
    "product": "Sản phẩm",
    "provider": "Đối tác nhà bảo hiểm",
    "line": "Loại bảo hiểm",
    "seller_ref": "Code Sale",
    "sale_channel": "Channel Sale",
    "insured_name": "Tên Người được BH",
    "insured_dob": "Ngày sinh NĐBH",
    "buyer_name": "Tên Bên mua BH",
    "contract_no": "Số hợp đồng",
    "start_date": "Ngày bắt đầu hiệu lực",
    "end_date": "Ngày kết thúc hiệu lực",
    "amount": "Số tiền thanh toán",
    "converted_sales": "Doanh số qui đổi",
    "net_revenue": "Doanh thu trước thuế",
    "today_amount": "Doanh số hôm nay",
    "ag_bonus": "AG_bonus",
    "sm_or": "SM_OR",
    "sd_or": "SD_OR",
    "sm_io": "SM_IO",
    "sd_io": "SD_IO",
    "referrals": "Số người giới thiệu",
    "agents": "Số AG thực tế",
    "new_agents": "Tuyển dụng mới AG",
    "active_agents": "AG Active",
    "renewal_seller_ref": "Code Sale tái tục",
    "renewal_buyer_name": "BMBH tái tục",
    "renewal_contract_no": "Số hợp đồng tái tục",
    "renewal_product": "Sản phẩm tái tục",
    "renewal_channel": "Channel tái tục",
    "renewal_start_date": "Ngày bắt đầu hiệu lực đơn tái tục",
    "renewed_amount": "Số tiền tái tục",
    "expiry_month": "Tháng",
    "payment_due": "Hạn thanh toán",
    "renewal_status": "Trạng thái",
    "policies": "Số lượng",
    "premium_due": "Tổng phí BH cần tái tục",
    "premium_renewed": "Tổng phí BH đã tái tục",
    "renewal_ratio": "Tỉ lệ tái tục",
    "channel_tracker.sd_name": "SD phụ trách",
    "renewal_detail.insured_name": "NĐBH",
    "renewal_detail.buyer_name": "BMBH",
    "renewal_detail.agent_code": "Code Nhân sự",
    "renewal_detail.agent_name": "Tên Sale",
    "renewal_detail.channel": "Channel Nhân sự",
    "renewal_by_director.sd_name": "Họ tên SD",
}

# Display labels for the renewal statuses of an expiring policy.
STATUS_WORDS = {
    "renewed": "Đã tái tục",
    "overdue": "Quá hạn tái tục",
    "due_soon": "Gần đến hạn",
    "not_due": "Chưa đến hạn tái tục",
}

# Workbook tab name for each report.
TAB_NAMES = {
    "sales_detail": "detail",
    "agent_tracker": "tracking AG",
    "manager_tracker": "tracking SM",
    "director_tracker": "tracking SD",
    "channel_tracker": "tracking CD",
    "renewal_detail": "theo dõi tái tục detail",
    "renewal_by_manager": "theo dõi tái tục SM",
    "renewal_by_director": "theo dõi tái tục SD",
}

# Label for the total row (Vietnamese for "grand total").
TOTAL_LABEL = "TỔNG CỘNG"


@dataclass(frozen=True)
class Labels:
    """Overrides for headings, status labels, the total row label and tab names. Missing keys use the defaults."""

    headings: Mapping[str, str] = field(default_factory=dict, hash=False)
    statuses: Mapping[str, str] = field(default_factory=dict, hash=False)
    total: str = TOTAL_LABEL
    tabs: Mapping[str, str] = field(default_factory=dict, hash=False)

    def heading(self, report: str, column: str) -> str:
        """Return the heading for a report column, falling back to the column name."""
        candidates = (
            mapping.get(key)
            for mapping in (self.headings, HEADINGS)
            for key in (f"{report}.{column}", column)
        )
        return next(filter(None, candidates), column)

    def tab(self, report: str) -> str:
        """Return the tab name for a report, falling back to the report name."""
        return self.tabs.get(report) or TAB_NAMES.get(report, report)

    def status_words(self) -> dict[str, str]:
        """Return the display label for each renewal status."""
        return {**STATUS_WORDS, **self.statuses}
